SELECT *, speeding AND NOT lag(speeding, 1, false) OVER (PARTITION BY car_plate ORDER BY time_us) AS starts
FROM (SELECT *, coalesce(speed > speed_limit, false) AS speeding FROM $kinematics)
