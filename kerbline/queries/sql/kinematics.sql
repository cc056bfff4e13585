SELECT car_plate, time_us, road_name, car_lane, car_length, road_length, speed_limit,
       (x - x1) / d AS speed,
       (x - 2 * x1 + x2) / (d * d) AS acceleration,
       car_lane = lane1 AS lane_change
FROM (
    SELECT *, car_length::BIGINT AS x,
           lag(car_length::BIGINT) OVER track AS x1,
           lag(car_length::BIGINT, 2) OVER track AS x2,
           lag(car_lane) OVER track AS lane1,
           (time_us - lag(time_us) OVER track) / 1e6 + 1e-1 AS d
    FROM $latest_versions
    WINDOW track AS (PARTITION BY car_plate ORDER BY time_us)
)
