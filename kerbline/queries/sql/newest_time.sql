SELECT max(time_us) FROM readings WHERE car_plate IS NOT NULL
