(SELECT 'list_over_speed' AS result_name, car_plate, speed, collision_risk FROM $over_speed ORDER BY car_plate LIMIT 5)
UNION ALL BY NAME
SELECT 'list_collisions_risk' AS result_name, car_plate, speed FROM $publish_roundtrip WHERE row_no <= 5
UNION ALL BY NAME
SELECT 'top_100' AS result_name, car_plate, n_roads FROM $top_vehicles
UNION ALL BY NAME
SELECT 'list_banned_cars' AS result_name, car_plate FROM $banned_vehicles
UNION ALL BY NAME
(SELECT 'list_roads' AS result_name, road_name, mean_speed, avg_traversal_time, n_accidents
 FROM $road_stats ORDER BY road_name NULLS FIRST LIMIT 5)
UNION ALL BY NAME
SELECT 'list_dangerous_cars' AS result_name, car_plate FROM $dangerous_vehicles
