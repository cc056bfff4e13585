SELECT count(*) AS n_over_speed FROM $over_speed
