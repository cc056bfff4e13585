SELECT road_name, window_start_us, count(DISTINCT car_plate) AS n_vehicles,
       n_vehicles / max(lanes_f + lanes_b) FILTER (lanes_f + lanes_b > 0) AS per_lane
FROM (
    SELECT road_name, car_plate, (floor(time_us / 10e6)::BIGINT - unnest(range(6))) * 10000000 AS window_start_us
    FROM readings
    WHERE time_us IS NOT NULL AND car_plate IS NOT NULL AND road_name IS NOT NULL
)
LEFT JOIN roads USING (road_name)
GROUP BY road_name, window_start_us
