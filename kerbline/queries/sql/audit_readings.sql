SELECT road_name, length IS NOT NULL AS listed, count(*) AS n_rows,
       count(*) FILTER (time_us IS NULL OR car_plate IS NULL OR road_name IS NULL OR car_lane IS NULL
                        OR car_length IS NULL OR road_length IS NULL OR landed.speed_limit IS NULL) AS n_incomplete,
       count(*) FILTER (car_plate IS NOT NULL AND time_us IS NOT NULL AND seq < last_seq) AS n_superseded,
       CASE WHEN listed THEN count(*) FILTER (car_lane < 0 OR car_lane >= lanes_f + lanes_b) END AS n_bad_lane,
       CASE WHEN listed THEN count(*) FILTER (car_length < 0 OR car_length >= length) END AS n_off_road,
       CASE WHEN listed
            THEN count(*) FILTER (road_length <> length OR landed.speed_limit <> roads.speed_limit) END AS n_outdated
FROM (SELECT DISTINCT *, max(seq) OVER (PARTITION BY car_plate, time_us) AS last_seq FROM readings) AS landed
LEFT JOIN roads USING (road_name)
GROUP BY road_name, length
