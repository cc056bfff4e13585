SELECT *, $freshness AS stamp_us
FROM (
    SELECT 'n_roads' AS metric, n_roads AS metric_value FROM $n_roads
    UNION ALL SELECT 'n_cars', n_cars FROM $n_cars
    UNION ALL SELECT 'n_over_speed', n_over_speed FROM $n_over_speed
    UNION ALL SELECT 'n_collisions_risk', n_collisions_risk FROM $n_collisions_risk
)
