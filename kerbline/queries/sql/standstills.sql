WITH paired AS (
    SELECT *, coalesce(road_name = lag(road_name) OVER track AND car_lane = lag(car_lane) OVER track
                       AND car_length = lag(car_length) OVER track
                       AND time_us - lag(time_us) OVER track < 60000000, false) AS stays
    FROM $latest_versions
    WINDOW track AS (PARTITION BY car_plate ORDER BY time_us)
)
SELECT car_plate, min(time_us) AS start_us, max(time_us) AS end_us, road_name, car_lane, car_length,
       count(*) AS n_readings, end_us - start_us > max(collision_fix_time) * 1e6 AS overdue
FROM (SELECT *, count(*) FILTER (NOT stays) OVER (PARTITION BY car_plate ORDER BY time_us) AS stay FROM paired)
LEFT JOIN roads USING (road_name)
GROUP BY car_plate, stay, road_name, car_lane, car_length
HAVING end_us - start_us >= 10000000
