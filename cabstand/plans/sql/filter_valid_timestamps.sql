SELECT service_color, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, fare_amount
FROM checked
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
