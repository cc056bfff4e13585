WITH paired AS (
    SELECT *, time_us - lag(time_us) OVER (PARTITION BY car_plate ORDER BY time_us) >= 60000000 AS after_silence
    FROM $latest_versions
    WHERE road_name IS NOT NULL
), journeys AS (
    SELECT car_plate, arg_min(road_name, time_us) AS origin_road, arg_max(road_name, time_us) AS destination_road,
           (max(time_us) - min(time_us)) / 1e6 AS duration_s
    FROM (
        SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY car_plate ORDER BY time_us) AS journey FROM paired
    )
    GROUP BY car_plate, journey
)
SELECT origin_road, destination_road, count(*) AS n_journeys, count(DISTINCT car_plate) AS n_vehicles,
       avg(duration_s) AS mean_duration_s
FROM journeys
GROUP BY ALL
