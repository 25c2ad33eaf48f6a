SELECT floor(hours * 4) / 4 AS hours_from, floor(trip_distance) AS miles_from,
    count(*) AS trip_count
FROM trips
WHERE service_color = 'yellow' AND pickup_month = '2023-01-01'
GROUP BY ALL
