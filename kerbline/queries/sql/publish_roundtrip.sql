SELECT car_plate,
       row_number() OVER (ORDER BY road_name NULLS FIRST, car_lane NULLS FIRST, car_length, car_plate) AS row_no,
       time_us, road_name, car_lane, car_length, speed, $newest_time AS stamp_us
FROM $collision_risk
