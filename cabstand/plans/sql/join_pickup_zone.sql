SELECT service_color, pickup_ts, pulocationid, pickup_borough, pickup_zone, pickup_service_zone
FROM located
