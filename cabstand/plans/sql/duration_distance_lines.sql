SELECT service_color, pickup_month, count(*) AS trip_count,
    nullif(regr_slope(hours, trip_distance), 'NaN'::DOUBLE) AS hours_per_mile,
    nullif(regr_intercept(hours, trip_distance), 'NaN'::DOUBLE) AS base_hours,
    nullif(corr(hours, trip_distance), 'NaN'::DOUBLE) AS pearson_r
FROM trips
WHERE trip_distance < 100 AND hours < 10
GROUP BY service_color, pickup_month
