SELECT site_id, metric, seq, stamp_us, metric_value
FROM $stamp_changes
WHERE changed AND metric IN ('n_cars', 'n_over_speed', 'n_collisions_risk')
QUALIFY row_number() OVER (PARTITION BY site_id, metric ORDER BY seq DESC) <= 1024
