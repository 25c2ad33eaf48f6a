SELECT
    row_number() OVER (ORDER BY count(*) DESC, pickup_borough NULLS LAST, service_color)::INT - 1
        AS position,
    pickup_borough, count(*) AS trip_count, service_color
FROM located
GROUP BY pickup_borough, service_color
QUALIFY position < 10
