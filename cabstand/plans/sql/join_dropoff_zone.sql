SELECT service_color, dropoff_ts, dolocationid, dropoff_borough, dropoff_zone, dropoff_service_zone
FROM located
