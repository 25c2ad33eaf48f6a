WITH issues AS (
    SELECT *, 0 AS revision FROM yellow_trips
    UNION ALL BY NAME
    SELECT * FROM yellow_reissues
),
newest AS (
    SELECT * FROM issues QUALIFY revision = max(revision) OVER (PARTITION BY source_file)
)
SELECT source_file, revision,
    try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_ts,
    try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_ts,
    pulocationid, dolocationid, trip_distance, fare_amount
FROM newest
WHERE pickup_ts::VARCHAR = tpep_pickup_datetime AND dropoff_ts::VARCHAR = tpep_dropoff_datetime
    AND isfinite(trip_distance) AND trip_distance >= 0
    AND isfinite(fare_amount) AND fare_amount >= 0
