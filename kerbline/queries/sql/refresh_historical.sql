SELECT *, $newest_time AS stamp_us
FROM (
    SELECT 'top_100' AS result_name, car_plate AS item, n_roads::DOUBLE AS figure FROM $top_vehicles
    UNION ALL SELECT 'list_banned_cars', car_plate, count_speeding FROM $banned_vehicles
    UNION ALL SELECT 'list_roads', road_name, avg_traversal_time FROM $road_stats
    UNION ALL SELECT 'list_dangerous_cars', car_plate, risk_i FROM $dangerous_vehicles
)
