SELECT service_color, pickup_date, count(*) AS trip_count
FROM trips
GROUP BY ALL
