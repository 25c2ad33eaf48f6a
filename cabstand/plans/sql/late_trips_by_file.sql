WITH dated AS (
    SELECT *, date_diff('month', pickup_month, file_month) AS months_late FROM trips
)
SELECT service_color, source_file, file_month,
    count(*) FILTER (months_late > 0) AS late_trips,
    count(*) FILTER (months_late < 0) AS early_trips,
    count(*) FILTER (months_late = 0) AS on_time_trips,
    (max(file_month - pickup_date) FILTER (months_late > 0))::INT AS max_days_late,
    count(DISTINCT pickup_month) AS months_touched
FROM dated
GROUP BY service_color, source_file, file_month
