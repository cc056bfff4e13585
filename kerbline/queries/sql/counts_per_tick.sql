-- The live counts of a table "snapshots", which has one row for each tick and live vehicle.
SELECT tick_us,
       count(DISTINCT road_name) AS n_roads,
       count(*) AS n_cars,
       count(*) FILTER (abs(speed) > speed_limit) AS n_over_speed,
       count(*) FILTER (v < 0 OR v > 0 AND p + 2e-6 * v >= car_length) AS n_collisions_risk,
       max(time_us) AS stamp_us
FROM snapshots
LEFT JOIN (
    SELECT tick_us, car_plate, lag(speed) OVER lane AS v, lag(car_length) OVER lane AS p
    FROM snapshots
    WHERE speed IS NOT NULL
    WINDOW lane AS (PARTITION BY tick_us, road_name, car_lane ORDER BY car_length, car_plate)
) USING (tick_us, car_plate)
GROUP BY tick_us
