WITH paired AS (
    SELECT *, time_us - lag(time_us) OVER (PARTITION BY car_plate ORDER BY time_us) >= 60000000 AS after_silence
    FROM $latest_versions
)
SELECT car_plate, min(time_us) AS start_us, max(time_us) AS end_us, count(*) AS n_readings,
       max(time_us) > $newest_time - 60000000 AS still_live
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY car_plate ORDER BY time_us) AS session FROM paired)
GROUP BY car_plate, session
