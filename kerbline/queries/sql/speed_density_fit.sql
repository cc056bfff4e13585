SELECT road_name, count(*) AS n_points,
       CASE WHEN min(x) = max(x) THEN NULL WHEN abs(regr_slope(y, x)) < 1e-9 THEN 0 ELSE regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT road_name, count(DISTINCT car_plate) AS x, median(abs(speed)) AS y
    FROM $steps
    GROUP BY road_name, floor(time_us / 60e6)
)
GROUP BY road_name
