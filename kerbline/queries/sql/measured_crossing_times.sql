SELECT road_name, count(*) AS n_trips, count(*) FILTER (complete) AS n_complete,
       avg((end_us - start_us) / 1e6) FILTER (complete) AS mean_s,
       median((end_us - start_us) / 1e6) FILTER (complete) AS median_s,
       max(length / speed_limit) FILTER (speed_limit > 0) AS at_limit_s
FROM $trips LEFT JOIN roads USING (road_name)
GROUP BY road_name
