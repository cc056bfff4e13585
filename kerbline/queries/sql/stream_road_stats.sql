SELECT road_name, count(*) AS n_readings, avg(abs(speed)) AS mean_speed, count(*) FILTER (speed = 0) AS n_accidents,
       avg(road_length) / nullif(avg(abs(speed)), 0) AS avg_traversal_time
FROM $kinematics
GROUP BY road_name
