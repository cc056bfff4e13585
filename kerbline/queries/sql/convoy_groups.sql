WITH RECURSIVE entries AS (
    SELECT * FROM $latest_versions WHERE car_length = 0
), companions AS (
    SELECT own.car_plate AS a, other.car_plate AS b
    FROM entries AS own JOIN entries AS other USING (road_name)
    WHERE own.car_plate <> other.car_plate AND abs(own.time_us - other.time_us) <= 3000000
    GROUP BY ALL
    HAVING count(DISTINCT road_name) >= 3
), reaches (car_plate, other) AS (
    SELECT a, a FROM companions
    UNION
    SELECT car_plate, b FROM reaches JOIN companions ON a = other
)
SELECT car_plate, min(other) AS convoy, count(*) AS n_vehicles,
       (SELECT count(*) FROM companions WHERE a = car_plate) AS n_companions
FROM reaches
GROUP BY car_plate
