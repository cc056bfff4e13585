SELECT seq, car_plate, time_us, readings.road_name, car_lane, car_length, length AS road_length, roads.speed_limit
FROM readings LEFT JOIN roads USING (road_name)
