SELECT service_color, passenger_count, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY service_color) * 100 AS percent_pass_count
FROM trips
GROUP BY service_color, passenger_count
