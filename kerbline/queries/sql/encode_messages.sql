SELECT DISTINCT seq,
       concat(time_us::DECIMAL(19, 0) * 0.000001, ',', road_name, ',', car_plate, ',',
              car_lane, ',', car_length, ',', road_length, ',', speed_limit) AS payload
FROM readings
