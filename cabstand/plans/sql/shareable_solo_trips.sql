WITH solo AS (
    SELECT DISTINCT service_color, pickup_ts, dropoff_ts, pulocationid, dolocationid,
        trip_distance, fare_amount
    FROM trips
    WHERE passenger_count = 1 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
placed AS (
    SELECT *,
        count(*) OVER (
            route RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND INTERVAL 600 SECONDS FOLLOWING
        ) - 1 AS partners,
        if(date_diff('second', lag(pickup_ts) OVER route, pickup_ts) > 600, 1, 0) AS breaks
    FROM solo
    WINDOW route AS (PARTITION BY pulocationid, dolocationid ORDER BY pickup_ts)
),
chained AS (
    SELECT *, sum(breaks) OVER (PARTITION BY pulocationid, dolocationid ORDER BY pickup_ts) AS chain
    FROM placed
),
seated AS (
    SELECT *, row_number() OVER (PARTITION BY pulocationid, dolocationid, chain) AS seat
    FROM chained
)
SELECT pulocationid, dolocationid, count(*) AS solo_trips,
    count(*) FILTER (partners > 0) AS shareable_trips,
    (sum(partners) // 2)::BIGINT AS partner_pairs,
    count(*) FILTER (seat % 2 = 0) AS rides_saved
FROM seated
GROUP BY pulocationid, dolocationid
