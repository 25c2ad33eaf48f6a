SELECT service_color, pickup_service_zone, dropoff_service_zone, count(*) AS trip_count,
    count(passenger_count) AS known_trips, count(*) FILTER (passenger_count = 1) AS solo_trips,
    solo_trips / trip_count * 100 AS percent_solo,
    solo_trips / nullif(known_trips, 0) * 100 AS percent_solo_known
FROM located
GROUP BY service_color, pickup_service_zone, dropoff_service_zone
