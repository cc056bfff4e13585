SELECT site_id, stamp_us, make_timestamp(stamp_us) AS stamp_at,
       first(metric_value ORDER BY seq) FILTER (metric = 'n_roads') AS n_roads,
       first(metric_value ORDER BY seq) FILTER (metric = 'n_cars') AS n_cars,
       first(metric_value ORDER BY seq) FILTER (metric = 'n_over_speed') AS n_over_speed,
       first(metric_value ORDER BY seq) FILTER (metric = 'n_collisions_risk') AS n_collisions_risk
FROM metric_polls
WHERE stamp_us IS NOT NULL AND metric IN ('n_roads', 'n_cars', 'n_over_speed', 'n_collisions_risk')
GROUP BY site_id, stamp_us
