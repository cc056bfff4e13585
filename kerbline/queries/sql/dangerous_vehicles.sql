SELECT car_plate, time_us, road_name, risk_counter, risk_i FROM $dangerous_driving WHERE dangerous_driving
