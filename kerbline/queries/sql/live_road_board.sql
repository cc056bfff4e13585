SELECT road_name,
       count(roads.length) > 0 AS listed,
       count(car_plate) AS n_cars,
       count(*) FILTER (abs(speed) > live.speed_limit) AS n_over_speed,
       count(*) FILTER (speed = 0) AS n_stopped,
       count(car_plate) / max(cells) FILTER (cells > 0) AS density
FROM $current_vehicles AS live
FULL JOIN (SELECT *, length::HUGEINT * (lanes_f::BIGINT + lanes_b) AS cells FROM roads) AS roads USING (road_name)
WHERE road_name IS NOT NULL
GROUP BY road_name
