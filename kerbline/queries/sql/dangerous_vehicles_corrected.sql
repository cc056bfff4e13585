SELECT car_plate, time_us, road_name, risk_counter, risk_i
FROM $corrected_risk_scores
QUALIFY time_us = max(time_us) OVER (PARTITION BY car_plate) AND time_us > max(time_us) OVER () - 60000000
    AND dangerous_driving
