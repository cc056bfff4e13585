SELECT road_name, car_lane, car_length, count(*) AS n_vehicles
FROM $current_vehicles
WHERE road_name IS NOT NULL AND car_lane IS NOT NULL AND car_length IS NOT NULL
  AND car_length IS DISTINCT FROM road_length::BIGINT - 1
GROUP BY ALL
HAVING count(*) >= 2
