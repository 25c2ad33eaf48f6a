WITH shares AS (
    SELECT service_color, passenger_count,
        count(*) / sum(count(*)) OVER (PARTITION BY service_color) * 100 AS percent_pass_count
    FROM trips
    GROUP BY service_color, passenger_count
)
SELECT *, round_even(percent_pass_count, 0)::INT || '%' AS percent_label
FROM shares
WHERE passenger_count IS NOT NULL
