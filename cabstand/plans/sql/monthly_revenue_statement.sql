WITH amounts AS (
    SELECT service_color, pickup_month, payment_type,
        list_transform(
            [fare_amount, tip_amount, tolls_amount, extra, airport_fee, ehail_fee, total_amount],
            lambda amount: if(isfinite(amount), amount, 0)
        ) AS paid,
        paid[4] + paid[5] + paid[6] AS surcharge
    FROM trips
)
SELECT service_color, pickup_month, payment_type, count(*) AS trip_count,
    sum(paid[1]) AS fare_sum, sum(paid[2]) AS tip_sum, sum(paid[3]) AS tolls_sum,
    sum(surcharge) AS surcharge_sum, sum(paid[7]) AS total_sum,
    tip_sum / nullif(fare_sum, 0) * 100 AS percent_tip,
    count(*) FILTER (abs(paid[7] - (paid[1] + paid[2] + paid[3] + surcharge)) > 0.005)
        AS unbalanced_trips
FROM amounts
GROUP BY service_color, pickup_month, payment_type
