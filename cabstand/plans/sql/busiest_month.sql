SELECT month(pickup_ts)::INT AS pickup_month_yellow,
    count(*) FILTER (service_color = 'yellow') AS count_yellow,
    month(pickup_ts)::INT AS pickup_month_green,
    count(*) FILTER (service_color = 'green') AS count_green,
    count(*) AS total_trips,
    monthname(pickup_ts) AS month_name
FROM trips
GROUP BY ALL
HAVING count_yellow > 0 AND count_green > 0
ORDER BY total_trips DESC, pickup_month_yellow
LIMIT 1
