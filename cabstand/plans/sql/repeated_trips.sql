SELECT service_color, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, fare_amount,
    count(*) AS copies, count(DISTINCT source_file) AS file_count,
    min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM trips
GROUP BY ALL
HAVING copies > 1
