-- One row for each of the four counts and for each entry of the six lists.
SELECT *, $newest_time AS stamp_us
FROM (
    SELECT metric AS result_name, '' AS item, metric_value::DOUBLE AS figure FROM $overview WHERE stamp_us IS NOT NULL
    UNION ALL SELECT 'list_over_speed', car_plate, speed FROM $over_speed
    UNION ALL SELECT 'list_collisions_risk', car_plate, speed FROM $collision_risk
    UNION ALL SELECT 'top_100', car_plate, n_roads FROM $top_vehicles
    UNION ALL SELECT 'list_banned_cars', car_plate, count_speeding FROM $banned_vehicles
    UNION ALL SELECT 'list_dangerous_cars', car_plate, risk_i FROM $dangerous_driving
    UNION ALL SELECT 'list_roads', road_name, mean_speed FROM $road_stats
)
