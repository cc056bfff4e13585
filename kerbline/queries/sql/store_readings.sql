SELECT make_timestamp(time_us)::DATE AS reading_date, count(*) AS n_readings, count(DISTINCT car_plate) AS n_plates,
       count(DISTINCT road_name) AS n_roads, min(time_us) AS first_us, max(time_us) AS last_us
FROM $latest_versions
GROUP BY ALL
