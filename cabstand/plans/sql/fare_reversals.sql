WITH billed AS (
    SELECT service_color, date_trunc('month', pickup_ts)::DATE AS pickup_month, fare_amount,
        row(service_color, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance)
            AS trip,
        row_number() OVER (PARTITION BY trip, fare_amount) AS copy_no
    FROM checked
    WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND good_distance
        AND isfinite(fare_amount) AND fare_amount <> 0
),
paired AS (
    SELECT *, count(*) OVER (PARTITION BY trip, abs(fare_amount), copy_no) = 2 AS cancelled
    FROM billed
)
SELECT service_color, pickup_month,
    count(*) FILTER (fare_amount > 0) AS charges,
    count(*) FILTER (fare_amount < 0) AS reversals,
    count(*) FILTER (fare_amount > 0 AND cancelled) AS cancelled_trips,
    coalesce(sum(fare_amount) FILTER (fare_amount > 0 AND cancelled), 0) AS cancelled_fare,
    count(*) FILTER (fare_amount < 0 AND NOT cancelled) AS unmatched_reversals
FROM paired
GROUP BY service_color, pickup_month
