SELECT pickup_month, pickup_borough,
    count(*) FILTER (service_color = 'yellow') AS count_yellow,
    count(*) FILTER (service_color = 'green') AS count_green,
    CASE sign(count_yellow - count_green) WHEN 1 THEN 'yellow' WHEN -1 THEN 'green' ELSE 'tie' END
        AS leader,
    count_green / count(*) * 100 AS percent_green
FROM located
GROUP BY pickup_month, pickup_borough
