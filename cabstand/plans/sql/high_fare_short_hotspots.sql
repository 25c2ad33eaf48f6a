WITH marked AS (
    SELECT *, fare_amount > 50 AND trip_distance < 1 AS flagged,
        avg(flagged::INT) OVER (PARTITION BY service_color) AS service_share
    FROM located
)
SELECT service_color, pulocationid, pickup_zone, count(*) AS trip_count,
    count(*) FILTER (flagged) AS flagged_trips, sum(fare_amount) FILTER (flagged) AS flagged_fare,
    avg(flagged::INT) / nullif(max(service_share), 0) AS lift
FROM marked
GROUP BY service_color, pulocationid, pickup_zone
HAVING flagged_trips > 0
