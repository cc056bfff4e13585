SELECT concat(time_us::DECIMAL(19, 0) * 0.000001, ' ', car_plate) AS record_key,
       concat(road_name, ' ', car_lane, ' ', car_length, ' ', road_length, ' ', speed_limit) AS record_value
FROM $latest_versions
