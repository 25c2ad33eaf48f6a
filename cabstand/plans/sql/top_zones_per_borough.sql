SELECT service_color, trip_end, z.borough,
    row_number() OVER (
        PARTITION BY service_color, trip_end, z.borough ORDER BY count(*) DESC, locationid
    )::INT AS zone_rank,
    locationid, zone_name, count(*) AS trip_count
FROM trip_ends JOIN zone_lookup z USING (locationid)
GROUP BY service_color, trip_end, z.borough, locationid, zone_name
QUALIFY zone_rank <= 5
