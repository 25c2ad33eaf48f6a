SELECT trip_distance, hours AS trip_duration_hours
FROM trips
WHERE service_color = 'yellow' AND pickup_month = '2023-01-01'
