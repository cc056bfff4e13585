SELECT car_plate, min(time_us) AS start_us, max(time_us) AS end_us, max(episodes) AS peak_episodes
FROM (SELECT *, sum(ban_begins::INT) OVER (PARTITION BY car_plate ORDER BY time_us) AS ban FROM $episode_counts)
WHERE episodes >= 10
GROUP BY car_plate, ban
