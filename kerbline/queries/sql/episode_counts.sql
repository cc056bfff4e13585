-- At each reading, the episodes that start in its last ten seconds, plus one that was already under way.
SELECT *, episodes >= 10 AND lag(episodes) OVER (PARTITION BY car_plate ORDER BY time_us) < 10 AS ban_begins
FROM (
    SELECT *, count(*) FILTER (starts) OVER recent + (first_value(speeding AND NOT starts) OVER recent)::INT AS episodes
    FROM $speeding_flags
    WINDOW recent AS (PARTITION BY car_plate ORDER BY time_us RANGE BETWEEN 10000000 PRECEDING AND CURRENT ROW)
)
