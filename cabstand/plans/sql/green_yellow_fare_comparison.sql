WITH green AS (
    SELECT pickup_ts, pulocationid, dolocationid, fare_amount
    FROM trips
    WHERE service_color = 'green'
),
yellow AS (
    SELECT pickup_ts, pulocationid, dolocationid, min(fare_amount) AS yellow_fare
    FROM trips
    WHERE service_color = 'yellow'
    GROUP BY ALL
)
SELECT green.*, yellow.pickup_ts AS yellow_pickup_ts, yellow_fare,
    fare_amount - yellow_fare AS fare_difference
FROM green ASOF LEFT JOIN yellow
    ON green.pulocationid = yellow.pulocationid
    AND green.dolocationid = yellow.dolocationid
    AND green.pickup_ts >= yellow.pickup_ts
