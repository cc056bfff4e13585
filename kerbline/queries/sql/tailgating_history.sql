WITH lined_up AS (
    SELECT *, lead(car_plate) OVER lane AS leader_plate, lead(car_length) OVER lane AS leader_cell
    FROM $second_snapshots
    WINDOW lane AS (PARTITION BY second, road_name, car_lane ORDER BY car_length, car_plate)
)
SELECT road_name, car_plate AS follower_plate, leader_plate,
       count(*) AS n_seconds, min(leader_cell::BIGINT - car_length) AS min_gap
FROM lined_up
WHERE speed > 0 AND car_length + 2 * speed >= leader_cell
GROUP BY ALL
