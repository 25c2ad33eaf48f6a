SELECT service_color, pickup_month,
    row_number() OVER (
        PARTITION BY service_color, pickup_month ORDER BY count(*) DESC, pulocationid, dolocationid
    )::INT AS route_rank,
    pulocationid, dolocationid, pickup_zone, dropoff_zone, count(*) AS trip_count,
    avg(fare_amount) AS mean_fare
FROM located
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY service_color, pickup_month, pulocationid, dolocationid, pickup_zone, dropoff_zone
QUALIFY route_rank <= 10
