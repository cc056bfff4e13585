-- Each distinct poll with a stamp, and whether that stamp differs from the one polled before it.
SELECT *, stamp_us IS DISTINCT FROM lag(stamp_us) OVER (PARTITION BY site_id, metric ORDER BY seq) AS changed
FROM (SELECT DISTINCT * FROM metric_polls WHERE stamp_us IS NOT NULL)
