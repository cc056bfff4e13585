SELECT car_plate, time_us, road_name, car_lane, car_length, road_length, speed_limit, seq,
       make_timestamp(time_us)::DATE AS reading_date
FROM $valid_messages
QUALIFY seq = max(seq) OVER (PARTITION BY car_plate, time_us)
