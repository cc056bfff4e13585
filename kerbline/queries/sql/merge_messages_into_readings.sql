WITH sent AS (SELECT * EXCLUDE (seq, reading_date) FROM $ingest_stream), history AS (
    SELECT car_plate, time_us, road_name, car_lane, car_length, road_length, speed_limit FROM $latest_versions
)
SELECT sent.*,
       CASE WHEN history.time_us IS NULL THEN 'inserted'
            WHEN sent IS NOT DISTINCT FROM history THEN 'unchanged'
            ELSE 'updated' END AS action
FROM sent LEFT JOIN history ON sent.car_plate = history.car_plate AND sent.time_us = history.time_us
UNION ALL
SELECT *, 'kept' FROM history ANTI JOIN sent USING (car_plate, time_us)
