WITH days AS (
    SELECT pickup_date, count(*) AS trip_count, day(pickup_date)::INT AS pickup_day,
        sum(count(*)) OVER () / 30 AS mean_trips
    FROM trips
    WHERE service_color = 'yellow' AND pickup_month = '2023-06-01'
    GROUP BY pickup_date
)
SELECT *, mean_trips * 1.8 AS anom_upper, mean_trips * 0.2 AS anom_lower,
    trip_count NOT BETWEEN anom_lower AND anom_upper AS anomaly
FROM days
