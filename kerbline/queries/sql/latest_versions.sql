-- The readings: the last version of every row that has a plate and a time.
SELECT * FROM readings
WHERE car_plate IS NOT NULL AND time_us IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car_plate, time_us ORDER BY seq DESC) = 1
