SELECT service_color, count(*) - count(passenger_count) AS trip_count,
    trip_count / count(*) * 100 AS percent_pass_count
FROM trips
GROUP BY service_color
HAVING trip_count > 0
