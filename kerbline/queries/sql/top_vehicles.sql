SELECT car_plate, count(DISTINCT road_name) AS n_roads
FROM $latest_versions
GROUP BY car_plate
ORDER BY n_roads DESC, car_plate
LIMIT 100
