SELECT car_plate, time_us, seq,
       CASE WHEN recent THEN 'recent'
            WHEN bool_or(recent) OVER (PARTITION BY car_plate)
                 AND row_number() OVER (PARTITION BY car_plate, recent ORDER BY time_us DESC) <= 2 THEN 'context'
            ELSE 'archived' END AS tier
FROM (SELECT *, time_us > max(time_us) OVER () - 10000000000 AS recent FROM $latest_versions)
