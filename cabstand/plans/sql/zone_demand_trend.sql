WITH days AS (
    SELECT locationid AS pulocationid, DATE '2023-01-01' + unnest(range(365))::INT AS pickup_date
    FROM zone_lookup
),
series AS (
    SELECT pulocationid AS locationid, pickup_date, count(pickup_ts) AS trip_count
    FROM days LEFT JOIN trips USING (pulocationid, pickup_date)
    GROUP BY ALL
)
SELECT *, avg(trip_count) OVER (in_order ROWS 6 PRECEDING) AS week_mean,
    trip_count - lag(trip_count, 7) OVER in_order AS week_change,
    (sum(trip_count) OVER in_order)::BIGINT AS year_to_date
FROM series
WINDOW in_order AS (PARTITION BY locationid ORDER BY pickup_date)
