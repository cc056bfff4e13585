SELECT count(DISTINCT road_name) AS n_roads FROM $current_vehicles
