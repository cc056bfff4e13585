SELECT road_name, floor(car_length / 50)::INT AS segment, count(*) AS n_steps, count(DISTINCT car_plate) AS n_vehicles,
       count(*) FILTER (speed = 0) AS n_stopped, median(abs(speed)) AS median_speed
FROM $steps
GROUP BY ALL
