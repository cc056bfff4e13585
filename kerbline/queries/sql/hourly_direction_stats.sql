SELECT road_name,
       CASE WHEN car_lane BETWEEN 0 AND lanes_f - 1 THEN 'forward'
            WHEN car_lane BETWEEN lanes_f AND lanes_f + lanes_b - 1 THEN 'backward'
            ELSE 'unknown' END AS direction,
       floor(time_us / 3600e6)::BIGINT * 3600000000 AS hour_us,
       count(DISTINCT car_plate) AS n_vehicles,
       avg(abs(speed)) AS mean_speed,
       count(*) FILTER (speed = 0) AS n_stopped,
       count(*) FILTER (abs(speed) > step.speed_limit) AS n_over_speed
FROM $steps AS step LEFT JOIN roads USING (road_name)
GROUP BY ALL
