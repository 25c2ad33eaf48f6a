WITH marks AS (
    SELECT service_color, pickup_ts FROM trips WHERE year(pickup_ts) = 2023
    UNION ALL
    SELECT service_color, unnest([TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01'])
    FROM (VALUES ('yellow'), ('green')) AS services (service_color)
)
SELECT service_color,
    lag(pickup_ts) OVER (PARTITION BY service_color ORDER BY pickup_ts) AS silent_from,
    pickup_ts AS silent_until,
    date_diff('second', silent_from, silent_until) / 3600 AS silent_hours
FROM marks
QUALIFY silent_hours >= 6
