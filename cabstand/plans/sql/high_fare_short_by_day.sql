SELECT day(pickup_ts)::INT AS pickup_day, count(*) AS trip_count
FROM trips
WHERE service_color = 'yellow' AND pickup_date BETWEEN '2023-01-01' AND '2023-01-07'
    AND fare_amount > 50 AND trip_distance < 1
GROUP BY ALL
