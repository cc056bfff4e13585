WITH readings AS $ingest_stream, history AS $kinematics, clocks AS (
    SELECT unnest([5, 30, 60]) * 1000000 + newest_us AS clock_us
    FROM (SELECT max(time_us) AS newest_us FROM readings JOIN messages USING (seq) WHERE time_us <= epoch_us(received_at))
    WHERE newest_us IS NOT NULL
), moving AS (FROM history), live AS (
    SELECT * FROM (SELECT * FROM $risk_scores QUALIFY time_us = max(time_us) OVER (PARTITION BY car_plate)), clocks
    WHERE time_us > clock_us - 60000000
), at_risk AS (
    SELECT * FROM live WHERE speed IS NOT NULL
    WINDOW lane AS (PARTITION BY clock_us, road_name, car_lane ORDER BY car_length, car_plate)
    QUALIFY lag(speed) OVER lane < 0
         OR lag(speed) OVER lane > 0 AND lag(car_length) OVER lane + 2e-6 * lag(speed) OVER lane >= car_length
), speeders AS (
    FROM live WHERE abs(speed) > speed_limit
), episodes AS (
    SELECT * FROM $speeding_flags, clocks WHERE time_us >= clock_us - 10000000
    QUALIFY speeding AND NOT lag(speeding, 1, false) OVER (PARTITION BY clock_us, car_plate ORDER BY time_us)
)
SELECT *, $newest_time AS stamp_us
FROM (
    SELECT clock_us, 'n_roads' AS result_name, '' AS item, count(DISTINCT road_name)::DOUBLE AS figure
    FROM clocks LEFT JOIN live USING (clock_us) GROUP BY 1
    UNION ALL SELECT clock_us, 'n_cars', '', count(car_plate) FROM clocks LEFT JOIN live USING (clock_us) GROUP BY 1
    UNION ALL SELECT clock_us, 'n_over_speed', '', count(car_plate)
              FROM clocks LEFT JOIN speeders USING (clock_us) GROUP BY 1
    UNION ALL SELECT clock_us, 'n_collisions_risk', '', count(car_plate)
              FROM clocks LEFT JOIN at_risk USING (clock_us) GROUP BY 1
    UNION ALL SELECT clock_us, 'list_over_speed', car_plate, speed FROM speeders
    UNION ALL SELECT clock_us, 'list_collisions_risk', car_plate, speed FROM at_risk
    UNION ALL SELECT clock_us, 'top_100', car_plate, n_roads FROM $top_vehicles, clocks
    UNION ALL SELECT clock_us, 'list_banned_cars', car_plate, count(*) FROM episodes GROUP BY 1, 3 HAVING count(*) >= 10
    UNION ALL SELECT clock_us, 'list_dangerous_cars', car_plate, risk_i FROM live
    UNION ALL SELECT clock_us, 'list_roads', road_name, mean_speed FROM $road_stats, clocks
)
