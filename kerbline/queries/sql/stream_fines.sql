SELECT car_plate, count(*) AS n_fines, max(time_us) AS last_fine_us FROM $speeding_flags WHERE starts GROUP BY car_plate
