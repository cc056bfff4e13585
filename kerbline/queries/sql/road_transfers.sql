SELECT from_road, road_name AS to_road, count(*) AS n_transfers, count(DISTINCT car_plate) AS n_vehicles,
       avg(gap_us / 1e6) AS mean_gap_s, count(*) / sum(count(*)) OVER (PARTITION BY from_road) AS share
FROM (
    SELECT *, lag(road_name) OVER track AS from_road, time_us - lag(time_us) OVER track AS gap_us,
           lag(car_length = road_length::BIGINT - 1) OVER track AS from_exit
    FROM $latest_versions
    WINDOW track AS (PARTITION BY car_plate ORDER BY time_us)
)
WHERE from_exit AND car_length = 0 AND from_road <> road_name AND gap_us < 60000000
GROUP BY from_road, road_name
