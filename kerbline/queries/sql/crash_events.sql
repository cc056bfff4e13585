WITH stops AS $standstills, openings AS (
    SELECT DISTINCT road_name, car_lane, car_length, start_us FROM stops AS own
    WHERE NOT EXISTS (
        SELECT * FROM stops AS other
        WHERE other.road_name = own.road_name AND other.car_lane = own.car_lane AND other.car_length = own.car_length
          AND other.start_us < own.start_us AND other.end_us >= own.start_us
    )
)
SELECT road_name, car_lane, car_length, openings.start_us, max(end_us) AS end_us,
       count(DISTINCT car_plate) AS n_vehicles, list_sort(list(DISTINCT car_plate)) AS plates
FROM stops ASOF JOIN openings USING (road_name, car_lane, car_length, start_us)
GROUP BY road_name, car_lane, car_length, openings.start_us
HAVING n_vehicles >= 2
