SELECT service_color, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, fare_amount
FROM trips
WHERE year(pickup_ts) = 2023
