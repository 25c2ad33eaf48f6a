WITH changes AS (
    SELECT service_color, unnest([pickup_ts, dropoff_ts, dropoff_ts::DATE::TIMESTAMP]) AS ts,
        unnest([1, -1, 0]) AS change
    FROM trips
    WHERE hours > 0 AND hours < 10
),
levels AS (
    SELECT service_color, ts::DATE AS trip_date,
        sum(sum(change)) OVER (PARTITION BY service_color ORDER BY ts)::BIGINT AS peak_trips,
        ts AS peak_ts
    FROM changes
    GROUP BY service_color, ts
)
SELECT *
FROM levels
WHERE peak_trips > 0
QUALIFY row_number() OVER (
    PARTITION BY service_color, trip_date ORDER BY peak_trips DESC, peak_ts
) = 1
