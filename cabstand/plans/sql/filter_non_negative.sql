SELECT service_color, pickup_text, dropoff_text, pulocationid, dolocationid, trip_distance,
    fare_amount
FROM checked
WHERE good_distance AND good_fare
