SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY line_no))::INT AS row_no, site_id, stamp_us,
       road_name, mean_speed, n_accidents, avg_traversal_time, row_no <= 5 AS in_preview
FROM $list_lines
WHERE list_name = 'list_roads'
