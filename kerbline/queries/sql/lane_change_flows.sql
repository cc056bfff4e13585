SELECT road_name, lane1 AS from_lane, car_lane AS to_lane, count(*) AS n_steps, count(DISTINCT car_plate) AS n_vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY road_name, lane1) AS share
FROM $steps
WHERE lane1 IS NOT NULL AND car_lane IS NOT NULL
GROUP BY road_name, lane1, car_lane
