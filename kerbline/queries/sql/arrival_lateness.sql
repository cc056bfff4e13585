SELECT floor(epoch_us(received_at) / 60e6)::BIGINT * 60000000 AS minute_us, count(*) AS n_rows,
       count(*) FILTER (delay_us > 60000000) AS n_late, count(*) FILTER (time_us < newest_us) AS n_out_of_order,
       max(delay_us) AS max_delay_us
FROM (
    SELECT *, epoch_us(received_at) - time_us AS delay_us,
           max(time_us) OVER (PARTITION BY car_plate ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_us
    FROM (SELECT DISTINCT * FROM readings WHERE car_plate IS NOT NULL AND time_us IS NOT NULL)
)
GROUP BY ALL
