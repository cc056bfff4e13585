SELECT car_plate, count(*) AS count_speeding
FROM (
    SELECT * FROM $speeding_flags
    WHERE time_us >= $newest_time - 10000000
    QUALIFY speeding AND NOT lag(speeding, 1, false) OVER (PARTITION BY car_plate ORDER BY time_us)
)
GROUP BY car_plate
HAVING count(*) >= 10
