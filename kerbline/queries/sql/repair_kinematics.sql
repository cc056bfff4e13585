SELECT repaired.*, CASE WHEN timely.time_us IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM $kinematics AS repaired
LEFT JOIN $stream_kinematics AS timely ON repaired.car_plate = timely.car_plate AND repaired.time_us = timely.time_us
WHERE repaired IS DISTINCT FROM timely
