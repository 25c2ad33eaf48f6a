SELECT service_color, source_file, pickup_text, dropoff_text, trip_distance, fare_amount,
    pickup_ts IS NULL AS bad_pickup, dropoff_ts IS NULL AS bad_dropoff,
    NOT good_distance AS bad_distance, NOT good_fare AS bad_fare
FROM checked
WHERE bad_pickup OR bad_dropoff OR bad_distance OR bad_fare
