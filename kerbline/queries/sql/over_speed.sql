SELECT car_plate, time_us, road_name, speed, speed_limit, collision_risk
FROM $collision_flags
WHERE abs(speed) > speed_limit
