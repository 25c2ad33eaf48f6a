SELECT avg(fare_per_mile) AS mean_fpm
FROM trips
WHERE service_color = 'yellow' AND pickup_month = '2023-03-01'
