SELECT road_name, car_lane, car_length, floor(time_us / 1e6)::BIGINT * 1000000 AS second_us,
       count(DISTINCT car_plate) AS n_vehicles, list_sort(list(DISTINCT car_plate)) AS plates
FROM $timely_rows
WHERE car_plate IS NOT NULL AND road_name IS NOT NULL AND car_lane IS NOT NULL AND car_length IS NOT NULL
  AND car_length IS DISTINCT FROM road_length::BIGINT - 1
GROUP BY road_name, car_lane, car_length, second_us
HAVING n_vehicles >= 2
