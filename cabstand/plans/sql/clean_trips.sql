SELECT service_color, pickup_ts, dropoff_ts, pickup_date, day(pickup_ts)::INT AS pickup_day,
    month(pickup_ts)::INT AS pickup_month, passenger_count, trip_distance, fare_amount,
    pulocationid, dolocationid, taxi_type
FROM trips
