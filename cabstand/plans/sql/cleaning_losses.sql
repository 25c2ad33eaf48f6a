SELECT service_color, file_month, vendorid, count(*) AS delivered_rows,
    count(*) - count(pickup_ts) AS bad_pickup,
    count(*) - count(dropoff_ts) AS bad_dropoff,
    count(*) FILTER (NOT good_distance) AS bad_distance,
    count(*) FILTER (NOT good_fare) AS bad_fare,
    count(*) - count(dropoff_ts - pickup_ts) FILTER (good_distance AND good_fare) AS rejected_rows,
    rejected_rows / count(*) * 100 AS percent_rejected
FROM checked
GROUP BY service_color, file_month, vendorid
