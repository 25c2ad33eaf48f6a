SELECT service_color, pickup_month, count(*) AS trip_count,
    count(*) FILTER (trip_distance = 0) AS zero_distance_trips,
    avg(fare_per_mile) AS mean_fpm, median(fare_per_mile) AS median_fpm,
    sum(fare_amount) FILTER (trip_distance > 0) / sum(trip_distance) FILTER (trip_distance > 0)
        AS pooled_fpm
FROM trips
GROUP BY service_color, pickup_month
