WITH january AS (
    SELECT * FROM trips WHERE service_color = 'yellow' AND pickup_month = '2023-01-01'
)
SELECT 'all' AS scope, count(*) AS trip_count,
    nullif(corr(trip_distance, hours), 'NaN'::DOUBLE) AS pearson_r
FROM january
UNION ALL
SELECT 'trimmed', count(*), nullif(corr(trip_distance, hours), 'NaN'::DOUBLE)
FROM january
WHERE trip_distance < 100 AND hours < 10
