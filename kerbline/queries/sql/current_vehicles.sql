SELECT * FROM $kinematics
QUALIFY time_us = max(time_us) OVER (PARTITION BY car_plate) AND time_us > max(time_us) OVER () - 60000000
