SELECT car_plate, time_us, road_name, car_lane, car_length, road_length, speed_limit, seq, n_versions
FROM $latest_versions
JOIN (SELECT car_plate, time_us, count(DISTINCT seq) AS n_versions FROM readings GROUP BY ALL)
USING (car_plate, time_us)
