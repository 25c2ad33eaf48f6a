WITH speeds AS (
    SELECT pickup_borough, isodow(pickup_ts) > 5 AS weekend, hour(pickup_ts)::INT AS pickup_hour,
        count(*) AS trip_count, sum(trip_distance) AS miles, sum(hours) AS hours
    FROM located
    WHERE plausible
    GROUP BY ALL
)
SELECT * EXCLUDE (miles, hours), miles / hours AS speed_mph,
    speed_mph / (sum(miles) OVER borough / sum(hours) OVER borough) AS relative_speed
FROM speeds
WINDOW borough AS (PARTITION BY pickup_borough)
