SELECT service_color, file_month, count(*) AS trip_count,
    count(*) FILTER (year(pickup_ts) <> 2023) AS stray_year,
    count(*) FILTER (secs < 0) AS negative_duration,
    count(*) FILTER (secs = 0) AS zero_duration,
    count(*) FILTER (hours >= 10) AS long_duration,
    count(*) FILTER (trip_distance = 0) AS zero_distance,
    count(*) FILTER (trip_distance >= 100) AS long_distance,
    count(*) FILTER (fare_amount = 0) AS zero_fare,
    count(*) FILTER (passenger_count IS NULL) AS missing_passengers,
    count(*) FILTER (NOT listed) AS unlocated,
    count(*) FILTER (
        year(pickup_ts) <> 2023 OR NOT plausible OR fare_amount = 0 OR passenger_count IS NULL
        OR NOT listed
    ) AS doubtful_trips
FROM located
GROUP BY ALL
