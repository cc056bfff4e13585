SELECT road_name, (row_number() OVER (PARTITION BY road_name ORDER BY count(*) DESC, car_plate))::INT AS place,
       car_plate, count(*) AS n_speeding, max(abs(speed)) AS max_speed
FROM $steps
WHERE abs(speed) > speed_limit
GROUP BY road_name, car_plate
QUALIFY place <= 5
