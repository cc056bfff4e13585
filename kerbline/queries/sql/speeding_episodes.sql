SELECT car_plate, min(time_us) AS start_us, max(time_us) AS end_us, first(road_name ORDER BY time_us) AS road_name,
       count(*) AS n_readings, max(speed) AS max_speed
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY car_plate ORDER BY time_us) AS episode FROM $speeding_flags)
WHERE speeding
GROUP BY car_plate, episode
