SELECT service_color, trip_end, locationid, count(*) AS trip_count,
    min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts
FROM trip_ends ANTI JOIN zone_lookup USING (locationid)
GROUP BY ALL
