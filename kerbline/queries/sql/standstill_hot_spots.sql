WITH spaced AS (
    SELECT *, car_length::BIGINT - lag(car_length) OVER (PARTITION BY road_name ORDER BY car_length) > 10 AS apart
    FROM $standstills
)
SELECT road_name, min(car_length) AS from_cell, max(car_length) AS to_cell, count(*) AS n_standstills,
       count(DISTINCT car_plate) AS n_vehicles, sum(end_us - start_us)::BIGINT AS blocked_us
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY road_name ORDER BY car_length) AS spot FROM spaced)
GROUP BY road_name, spot
HAVING count(*) >= 2
