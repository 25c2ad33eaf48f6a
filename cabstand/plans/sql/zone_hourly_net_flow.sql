WITH passages AS (
    SELECT pulocationid AS locationid, pickup_ts AS ts, -1 AS change FROM trips
    UNION ALL
    SELECT dolocationid, dropoff_ts, 1 FROM trips
),
hourly AS (
    SELECT locationid, date_trunc('hour', ts) AS hour_start,
        count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
        sum(change)::BIGINT AS net_flow
    FROM passages
    WHERE locationid IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(net_flow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS day_balance
FROM hourly
