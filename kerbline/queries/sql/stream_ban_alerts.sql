WITH readings AS $timely_rows
SELECT car_plate, time_us, road_name, speed FROM $episode_counts WHERE ban_begins
