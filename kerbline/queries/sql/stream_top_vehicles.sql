SELECT *, (row_number() OVER (ORDER BY n_roads DESC, car_plate))::INT AS place FROM $top_vehicles
