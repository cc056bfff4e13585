SELECT car_plate, count(*) AS n_flips, min(time_us) AS first_us, max(time_us) AS last_us
FROM (
    SELECT * FROM $latest_versions
    WINDOW track AS (PARTITION BY car_plate ORDER BY time_us)
    QUALIFY lag(road_name) OVER track = lead(road_name) OVER track AND road_name <> lag(road_name) OVER track
        AND lead(time_us) OVER track - lag(time_us) OVER track <= 5000000
)
GROUP BY car_plate
