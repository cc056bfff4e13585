WITH paired AS (
    SELECT *, coalesce(road_name = lag(road_name) OVER track
                       AND time_us - lag(time_us) OVER track < 60000000, false) AS goes_on,
           car_lane <> lag(car_lane) OVER track AS changes_lane
    FROM $latest_versions
    WINDOW track AS (PARTITION BY car_plate ORDER BY time_us)
)
SELECT car_plate, min(time_us) AS start_us, max(time_us) AS end_us, road_name,
       first(car_length ORDER BY time_us) AS first_cell,
       last(car_length ORDER BY time_us) AS last_cell,
       count(*) AS n_readings,
       count(*) FILTER (goes_on AND changes_lane) AS n_lane_changes,
       coalesce(first_cell = 0 AND last_cell = last(road_length::BIGINT ORDER BY time_us) - 1, false) AS complete
FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY car_plate ORDER BY time_us) AS trip FROM paired)
WHERE road_name IS NOT NULL
GROUP BY car_plate, trip, road_name
