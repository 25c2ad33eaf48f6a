SELECT fare_per_mile, avg(fare_per_mile) OVER () AS mean_fpm, fare_amount, trip_distance
FROM trips
WHERE service_color = 'yellow' AND pickup_month = '2023-03-01'
