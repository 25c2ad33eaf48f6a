WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
        list(fare_per_mile ORDER BY fare_per_mile)[(count(*) + 1) // 2] AS route_median_fpm
    FROM trips
    WHERE trip_distance > 0
    GROUP BY pulocationid, dolocationid
)
SELECT service_color, pickup_ts, pulocationid, dolocationid, fare_amount, trip_distance,
    fare_per_mile, route_trips, route_median_fpm
FROM trips JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND fare_per_mile > 5 * route_median_fpm
