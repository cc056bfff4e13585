SELECT f[1] AS road_name, f[2]::INT AS lanes_f, f[3]::INT AS lanes_b, f[4]::INT AS length, f[5]::INT AS speed_limit,
       f[6]::INT AS prob_of_new_car, f[7]::INT AS prob_of_changing_lane, f[8]::INT AS prob_of_collision,
       f[9]::INT AS car_speed_min, f[10]::INT AS car_speed_max, f[11]::INT AS car_acc_min, f[12]::INT AS car_acc_max,
       f[13]::INT AS collision_fix_time
FROM (SELECT line_no, string_split(line_text, ' ') AS f FROM road_lines)
WHERE len(f) = 13 AND f[1] <> '' AND len(list_filter(f[2:], lambda n: regexp_full_match(n, '-?[0-9]{1,9}'))) = 12
QUALIFY line_no = max(line_no) OVER (PARTITION BY f[1])
