SELECT count(*) AS n_cars FROM $current_vehicles
