SELECT
    CASE grouping(service_color, pickup_borough, pulocationid)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'service' ELSE 'all' END AS grain,
    service_color, pickup_borough, pulocationid, count(*) AS trip_count,
    sum(fare_amount) AS fare_sum, sum(trip_distance) AS distance_sum
FROM located
GROUP BY ROLLUP (service_color, pickup_borough, pulocationid)
HAVING count(*) > 0
