-- The risk score at every row of a table "moving", which has the columns of kinematics.
SELECT *, coalesce(risk_i >= 6, false) AS dangerous_driving
FROM (
    SELECT *, (sum(risk_counter) OVER frame)::BIGINT AS risk_i
    FROM (
        SELECT *, coalesce(speed > 100, false)::INT
                  + coalesce(acceleration > 100, false)::INT
                  + coalesce(lane_change AND bool_or(lane_change) OVER earlier, false)::INT AS risk_counter
        FROM moving
        WINDOW earlier AS (PARTITION BY car_plate ORDER BY time_us
                           RANGE BETWEEN 100000000 PRECEDING AND 1000000 PRECEDING)
    )
    WINDOW frame AS (PARTITION BY car_plate ORDER BY time_us RANGE BETWEEN 100000000 PRECEDING AND 1000000 PRECEDING)
)
