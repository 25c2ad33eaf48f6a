SELECT service_color, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, fare_amount
FROM trips
WHERE fare_amount > 50 AND trip_distance < 1
