SELECT max(time_us) AS stamp_us FROM $current_vehicles
