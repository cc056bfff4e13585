SELECT car_plate, tick_us, road_name, car_lane,
       x1 + (car_length::DOUBLE - x1) * (tick_us - t1) / (time_us - t1) AS position_cells
FROM (SELECT *, unnest(range(t1 // 1000000 - 1, time_us // 1000000 + 2)) * 1000000 AS tick_us FROM $steps)
WHERE tick_us > t1 AND tick_us <= time_us
