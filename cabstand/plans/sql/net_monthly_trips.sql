WITH judged AS (
    SELECT service_color, month(pickup_ts)::INT AS pickup_month, fare_amount AS fare,
        CASE
            WHEN row_number() OVER (
                PARTITION BY service_color, pickup_ts, dropoff_ts, pulocationid, dolocationid,
                    trip_distance, fare_amount
            ) > 1 THEN 'repeated'
            WHEN fare_amount > 0 AND EXISTS (
                FROM checked r
                WHERE r.service_color = t.service_color AND r.fare_amount = -t.fare_amount
                    AND r.pickup_ts = t.pickup_ts AND r.dropoff_ts = t.dropoff_ts
                    AND r.pulocationid IS NOT DISTINCT FROM t.pulocationid
                    AND r.dolocationid IS NOT DISTINCT FROM t.dolocationid
                    AND r.trip_distance = t.trip_distance
            ) THEN 'cancelled'
            ELSE 'net'
        END AS kind
    FROM trips t
)
SELECT service_color, pickup_month, count(*) AS gross_trips,
    count(*) FILTER (kind = 'repeated') AS repeated_trips,
    count(*) FILTER (kind = 'cancelled') AS cancelled_trips,
    count(*) FILTER (kind = 'net') AS net_trips,
    sum(fare) AS gross_fare,
    sum(if(kind = 'repeated', fare, 0)) AS repeated_fare,
    sum(if(kind = 'cancelled', fare, 0)) AS cancelled_fare,
    sum(if(kind = 'net', fare, 0)) AS net_fare
FROM judged
GROUP BY service_color, pickup_month
