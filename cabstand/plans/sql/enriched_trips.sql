SELECT service_color, vendorid, pickup_ts, dropoff_ts, passenger_count, trip_distance, ratecodeid,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, tip_amount,
    tolls_amount, total_amount, airport_fee, ehail_fee, trip_type, taxi_type, note, source_file,
    file_month, pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone,
    dropoff_service_zone
FROM located
