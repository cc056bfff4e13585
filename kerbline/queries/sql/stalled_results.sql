SELECT site_id, metric, min(seq) AS first_seq, stamp_us, count(*) AS n_polls,
       max(epoch_us(polled_at)) - min(epoch_us(polled_at)) AS stalled_us
FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY site_id, metric ORDER BY seq) AS run FROM $stamp_changes)
GROUP BY site_id, metric, run, stamp_us
HAVING stalled_us >= 60000000
