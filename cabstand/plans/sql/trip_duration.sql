SELECT service_color, pickup_ts, dropoff_ts, secs AS trip_duration_secs,
    hours AS trip_duration_hours
FROM trips
