WITH listed AS (
    SELECT *, true AS is_real FROM delivered
    UNION ALL BY NAME
    SELECT unnest(['yellow', 'green']) AS service_color
),
cells AS (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
    FROM listed UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (passenger_count, trip_distance, fare_amount, pulocationid, dolocationid)
    )
)
SELECT service_color, column_name, count(is_real) AS row_count,
    count(is_real) - count(value) AS null_count, count(value) - count(finite) AS non_finite_count,
    count(*) FILTER (finite < 0) AS negative_count, count(*) FILTER (finite = 0) AS zero_count,
    count(DISTINCT finite) AS distinct_count, min(finite) AS min_value, max(finite) AS max_value
FROM cells
GROUP BY service_color, column_name
