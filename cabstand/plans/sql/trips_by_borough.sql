SELECT service_color, trip_end, borough, count(*) AS trip_count
FROM trip_ends
GROUP BY ALL
