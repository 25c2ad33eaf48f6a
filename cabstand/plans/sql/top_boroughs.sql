SELECT service_color, trip_end, borough, count(*) AS trip_count
FROM trip_ends
GROUP BY service_color, trip_end, borough
QUALIFY row_number() OVER (
    PARTITION BY service_color, trip_end ORDER BY trip_count DESC, borough NULLS LAST
) <= 5
