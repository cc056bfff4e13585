SELECT * EXCLUDE (acceleration, lane_change), time_us > max(time_us) OVER () - 60000000 AS live
FROM $kinematics
QUALIFY time_us = max(time_us) OVER (PARTITION BY car_plate)
