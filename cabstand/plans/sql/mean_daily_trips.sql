SELECT count(*) AS trip_count, count(*) / 30 AS mean_trips
FROM trips
WHERE service_color = 'yellow' AND pickup_month = '2023-06-01'
