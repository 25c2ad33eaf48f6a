WITH months AS (
    SELECT service_color, pulocationid, pickup_month,
        count(*) / day(last_day(pickup_month)) AS mean_trips
    FROM trips
    WHERE year(pickup_ts) = 2023 AND pulocationid IS NOT NULL
    GROUP BY service_color, pulocationid, pickup_month
),
days AS (
    SELECT service_color, pulocationid, mean_trips,
        pickup_month + unnest(range(day(last_day(pickup_month))))::INT AS pickup_date
    FROM months
)
SELECT service_color, pulocationid, pickup_date, count(pickup_ts) AS trip_count, mean_trips,
    CASE WHEN trip_count > mean_trips * 1.8 THEN 'high'
        WHEN trip_count < mean_trips * 0.2 THEN 'low' END AS direction
FROM days LEFT JOIN trips USING (service_color, pulocationid, pickup_date)
GROUP BY service_color, pulocationid, pickup_date, mean_trips
HAVING direction IS NOT NULL
