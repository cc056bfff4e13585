WITH moving AS $kinematics
SELECT car_plate, time_us, risk_counter, risk_i, dangerous_driving FROM $risk_scores
