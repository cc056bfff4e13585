-- Every live vehicle that has a speed, with its flag.
SELECT *,
       coalesce(lag(speed) OVER lane < 0
                OR lag(speed) OVER lane > 0
                   AND lag(car_length) OVER lane + 2e-6 * lag(speed) OVER lane >= car_length, false) AS collision_risk
FROM $current_vehicles
WHERE speed IS NOT NULL
WINDOW lane AS (PARTITION BY road_name, car_lane ORDER BY car_length, car_plate)
