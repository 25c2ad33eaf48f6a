-- The views that the other statements read: delivered rows, clean trips and located trips.
WITH delivered AS (
    SELECT 'yellow' AS service_color,
        * RENAME (tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service_color,
        * RENAME (lpep_pickup_datetime AS pickup_text, lpep_dropoff_datetime AS dropoff_text)
    FROM green_trips
),
checked AS (
    SELECT *,
        CASE WHEN pickup_text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            AND pickup_text >= '0001'
            THEN try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
        CASE WHEN dropoff_text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            AND dropoff_text >= '0001'
            THEN try_strptime(dropoff_text, '%Y-%m-%d %H:%M:%S') END AS dropoff_ts,
        coalesce(isfinite(trip_distance) AND trip_distance >= 0, false) AS good_distance,
        coalesce(isfinite(fare_amount) AND fare_amount >= 0, false) AS good_fare
    FROM delivered
),
trips AS (
    SELECT *,
        pickup_ts::DATE AS pickup_date,
        date_trunc('month', pickup_ts)::DATE AS pickup_month,
        date_diff('second', pickup_ts, dropoff_ts) AS secs,
        secs / 3600 AS hours,
        fare_amount / nullif(trip_distance, 0) AS fare_per_mile,
        trip_distance > 0 AND trip_distance < 100 AND hours > 0 AND hours < 10 AS plausible
    FROM checked
    WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND good_distance AND good_fare
),
located AS (
    SELECT trips.*,
        p.borough AS pickup_borough,
        p.zone_name AS pickup_zone,
        p.service_zone AS pickup_service_zone,
        d.borough AS dropoff_borough,
        d.zone_name AS dropoff_zone,
        d.service_zone AS dropoff_service_zone,
        p.locationid IS NOT NULL AND d.locationid IS NOT NULL AS listed
    FROM trips
    LEFT JOIN zone_lookup p ON p.locationid = pulocationid
    LEFT JOIN zone_lookup d ON d.locationid = dolocationid
),
trip_ends AS (
    SELECT service_color, pickup_ts, 'pickup' AS trip_end, pulocationid AS locationid,
        pickup_borough AS borough
    FROM located
    UNION ALL
    SELECT service_color, pickup_ts, 'dropoff', dolocationid, dropoff_borough
    FROM located
)
