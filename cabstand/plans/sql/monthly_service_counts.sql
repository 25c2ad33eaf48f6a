SELECT month(pickup_ts)::INT AS pickup_month,
    count(*) FILTER (service_color = 'yellow') AS count_yellow,
    count(*) FILTER (service_color = 'green') AS count_green,
    count(*) AS total_trips
FROM trips
GROUP BY 1
HAVING count_yellow > 0 AND count_green > 0
