-- Every plate's last reading of each second, if it has a speed and a lane and is not in the exit cell.
SELECT * FROM (
    SELECT *, floor(time_us / 1e6)::BIGINT AS second FROM $kinematics
    QUALIFY time_us = max(time_us) OVER (PARTITION BY car_plate, floor(time_us / 1e6))
)
WHERE speed IS NOT NULL AND road_name IS NOT NULL AND car_lane IS NOT NULL
  AND car_length IS DISTINCT FROM road_length::BIGINT - 1
