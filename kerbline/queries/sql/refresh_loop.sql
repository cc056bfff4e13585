WITH passes AS (
    SELECT DISTINCT (floor(epoch_us(received_at) / 900e6)::BIGINT + 1) * 900000000 AS tick_us FROM readings
), seen AS (
    SELECT * FROM passes JOIN readings ON epoch_us(received_at) < tick_us AND time_us <= tick_us
    WHERE car_plate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tick_us, car_plate, time_us ORDER BY seq DESC) = 1
), snapshots AS (
    SELECT *, (car_length::BIGINT - lag(car_length) OVER track)
              / ((time_us - lag(time_us) OVER track) / 1e6 + 1e-1) AS speed
    FROM seen
    WINDOW track AS (PARTITION BY tick_us, car_plate ORDER BY time_us)
    QUALIFY lead(time_us) OVER track IS NULL AND time_us > tick_us - 60000000
)
SELECT tick_us AS pass_us,
       coalesce(n_roads, 0) AS n_roads,
       coalesce(n_cars, 0) AS n_cars,
       coalesce(n_over_speed, 0) AS n_over_speed,
       coalesce(n_collisions_risk, 0) AS n_collisions_risk,
       stamp_us
FROM (SELECT DISTINCT tick_us FROM seen) LEFT JOIN $counts_per_tick USING (tick_us)
