SELECT k[2] AS car_plate,
       split_part(k[1], '.', 1)::BIGINT * 1000000
           + (rpad(split_part(k[1], '.', 2), 7, '0')::BIGINT + 5) // 10 AS time_us,
       v[1] AS road_name, v[2]::INT AS car_lane, v[3]::INT AS car_length,
       v[4]::INT AS road_length, v[5]::INT AS speed_limit
FROM (SELECT record_key, string_split(record_key, ' ') AS k, string_split(record_value, ' ') AS v FROM keyed_records)
WHERE regexp_full_match(k[1], '[0-9]{1,10}(\.[0-9]+)?') AND k[2] <> '' AND v[1] <> ''
  AND len(list_filter(v[2:5], lambda n: regexp_full_match(n, '-?[0-9]{1,9}'))) = 4
QUALIFY record_key = max(record_key) OVER (PARTITION BY car_plate, time_us)
