SELECT stop.car_plate AS stopped_plate, stop.start_us, other.car_plate, stop.road_name,
       min(other.time_us) AS first_seen_us, min(stop.car_length - other.car_length) AS min_gap
FROM $standstills AS stop
JOIN $latest_versions AS other USING (road_name, car_lane)
WHERE other.car_plate <> stop.car_plate
  AND other.time_us BETWEEN stop.start_us AND stop.end_us
  AND stop.car_length::BIGINT - other.car_length BETWEEN 1 AND 50
GROUP BY ALL
