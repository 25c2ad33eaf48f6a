SELECT pulocationid, dolocationid, count(*) AS trip_count, avg(secs) AS mean_secs,
    list(secs ORDER BY secs)[(count(*) + 1) // 2] AS median_secs,
    list(secs ORDER BY secs)[(9 * count(*) + 9) // 10] AS p90_secs,
    avg(trip_distance) AS mean_miles
FROM trips
WHERE plausible AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
