WITH snapshots AS (
    SELECT * FROM (SELECT *, (time_us // 10000000 + unnest(range(-1, 8))) * 10000000 AS tick_us FROM $kinematics)
    WHERE time_us <= tick_us AND time_us > tick_us - 60000000 AND tick_us <= $newest_time
    QUALIFY time_us = max(time_us) OVER (PARTITION BY tick_us, car_plate)
)
SELECT * FROM $counts_per_tick
