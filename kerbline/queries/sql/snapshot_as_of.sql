SELECT car_plate, time_us, road_name, car_lane, car_length, road_length, speed_limit, speed,
       coalesce(abs(speed) > speed_limit, false) AS over_speed, as_of_us
FROM (SELECT *, max(time_us) OVER () - 75000000 AS as_of_us FROM $kinematics)
WHERE time_us <= as_of_us AND time_us > as_of_us - 60000000
QUALIFY time_us = max(time_us) OVER (PARTITION BY car_plate)
