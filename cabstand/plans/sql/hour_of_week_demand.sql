WITH week AS (
    SELECT service_color, pickup_borough, unnest(range(168)) AS week_hour, 0 AS trips
    FROM (SELECT DISTINCT service_color, pickup_borough FROM located)
    UNION ALL
    SELECT service_color, pickup_borough, (isodow(pickup_ts) - 1) * 24 + hour(pickup_ts), 1
    FROM located
)
SELECT service_color, pickup_borough, (week_hour // 24 + 1)::INT AS pickup_weekday,
    (week_hour % 24)::INT AS pickup_hour, sum(trips)::BIGINT AS trip_count,
    sum(trips) / sum(sum(trips)) OVER (PARTITION BY service_color, pickup_borough) * 100
        AS percent_of_week
FROM week
GROUP BY service_color, pickup_borough, week_hour
