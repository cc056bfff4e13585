WITH readings AS $timely_rows
SELECT * FROM $kinematics
