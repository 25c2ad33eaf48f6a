WITH flows AS (
    SELECT service_color, pickup_borough, dropoff_borough, count(*) AS trip_count
    FROM located
    GROUP BY ALL
)
SELECT flows.*,
    flows.trip_count
        / sum(flows.trip_count) OVER (PARTITION BY flows.service_color, flows.pickup_borough)
        * 100 AS percent_of_origin,
    coalesce(back.trip_count, 0) AS return_count
FROM flows
LEFT JOIN flows back
    ON back.service_color = flows.service_color
    AND back.pickup_borough IS NOT DISTINCT FROM flows.dropoff_borough
    AND back.dropoff_borough IS NOT DISTINCT FROM flows.pickup_borough
