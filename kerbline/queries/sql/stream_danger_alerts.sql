WITH readings AS $timely_rows
SELECT car_plate, time_us, road_name, risk_i
FROM $corrected_risk_scores
QUALIFY dangerous_driving AND NOT lag(dangerous_driving) OVER (PARTITION BY car_plate ORDER BY time_us)
