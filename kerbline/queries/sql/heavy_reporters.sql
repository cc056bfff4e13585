SELECT car_plate, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM readings
WHERE car_plate IS NOT NULL
GROUP BY car_plate
QUALIFY n_rows >= n_total * 15e-4
