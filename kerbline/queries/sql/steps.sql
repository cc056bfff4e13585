-- Consecutive readings with positions, on one road and under a minute apart.
SELECT *, lag(time_us) OVER track AS t1, lag(car_length) OVER track AS x1, lag(car_lane) OVER track AS lane1
FROM $kinematics
WINDOW track AS (PARTITION BY car_plate ORDER BY time_us)
QUALIFY road_name = lag(road_name) OVER track AND time_us - t1 < 60000000 AND speed IS NOT NULL
