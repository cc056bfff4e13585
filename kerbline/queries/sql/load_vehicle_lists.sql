SELECT site_id, list_name, (row_number() OVER (PARTITION BY seq ORDER BY line_no))::INT AS row_no, car_plate,
       CASE WHEN list_name IN ('list_over_speed', 'list_collisions_risk') THEN speed END AS speed,
       CASE WHEN list_name = 'list_over_speed' THEN collision_risk END AS collision_risk,
       CASE WHEN list_name = 'top_100' THEN n_roads END AS n_roads,
       stamp_us
FROM $list_lines AS line
WHERE seq IN (SELECT max(seq) FROM list_payloads GROUP BY site_id, list_name)
  AND (list_name IN ('list_over_speed', 'list_banned_cars', 'top_100')
       OR list_name = 'list_collisions_risk' AND line.collision_risk
       OR list_name = 'list_dangerous_cars' AND dangerous_driving)
QUALIFY row_no <= 5 OR list_name NOT IN ('list_over_speed', 'list_collisions_risk')
