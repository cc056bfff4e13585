-- The typed fields of every valid telemetry message.
SELECT DISTINCT seq, f[3] AS car_plate,
       split_part(f[1], '.', 1)::BIGINT * 1000000
           + (rpad(split_part(f[1], '.', 2), 7, '0')::BIGINT + 5) // 10 AS time_us,
       f[2] AS road_name, f[4]::INT AS car_lane, f[5]::INT AS car_length,
       f[6]::INT AS road_length, f[7]::INT AS speed_limit
FROM (SELECT seq, string_split(payload, ',') AS f FROM messages WHERE kind = 'message')
WHERE regexp_full_match(f[1], '[0-9]{1,10}(\.[0-9]+)?') AND f[2] <> '' AND f[3] <> ''
  AND len(list_filter(f[4:7], lambda n: regexp_full_match(n, '-?[0-9]{1,9}'))) = 4
