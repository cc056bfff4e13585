SELECT car_plate, road_name, car_lane, car_length, speed,
       lag(car_plate) OVER lane AS follower_plate,
       lag(speed) OVER lane AS follower_speed,
       car_length::BIGINT - lag(car_length) OVER lane AS gap
FROM $current_vehicles
WHERE speed IS NOT NULL
WINDOW lane AS (PARTITION BY road_name, car_lane ORDER BY car_length, car_plate)
QUALIFY follower_speed > 0 AND lag(car_length) OVER lane + 2 * follower_speed >= car_length
