WITH named AS (
    SELECT * REPLACE (
        nullif(translate(regexp_replace(car_plate, '^ +| +$', '', 'g'), loose, strict), '') AS car_plate,
        nullif(translate(regexp_replace(road_name, '^ +| +$', '', 'g'), loose, strict), '') AS road_name
    )
    FROM readings, (SELECT 'abcdefghijklmnopqrstuvwxyz０１２３４５６７８９' AS loose,
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789' AS strict)
), judged AS (
    SELECT car_plate, time_us, seq, road_name, car_lane, car_length,
           coalesce(length, road_length) AS road_length, coalesce(roads.speed_limit, named.speed_limit) AS speed_limit,
           CASE WHEN road_name IS NULL OR car_lane IS NULL OR car_length IS NULL THEN 'incomplete'
                WHEN car_length < 0 OR car_length >= coalesce(length, named.road_length) THEN 'off_road'
                WHEN car_lane < 0 OR car_lane >= lanes_f::BIGINT + lanes_b THEN 'bad_lane' END AS fault
    FROM named LEFT JOIN roads USING (road_name)
    WHERE car_plate IS NOT NULL AND time_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_plate, time_us ORDER BY seq DESC) = 1
)
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE
           WHEN lag(road_name) OVER track = road_name AND lead(road_name) OVER track = road_name
            AND time_us - lag(time_us) OVER track < 60000000 AND lead(time_us) OVER track - time_us < 60000000
            AND lag(car_length) OVER track <= lead(car_length) OVER track
            AND car_length NOT BETWEEN lag(car_length::BIGINT) OVER track - 10 AND lead(car_length::BIGINT) OVER track + 10
           THEN 'jump' ELSE 'ok' END) AS verdict
FROM judged
WINDOW track AS (PARTITION BY car_plate, fault ORDER BY time_us)
