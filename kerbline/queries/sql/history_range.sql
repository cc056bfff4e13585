SELECT site_id, metric, range_name, seq, stamp_us, metric_value
FROM $metric_history
JOIN (SELECT site_id, max(epoch_us(polled_at)) AS clock_us FROM metric_polls GROUP BY site_id) USING (site_id)
JOIN (VALUES ('1s', 1), ('10s', 10), ('1min', 60), ('5min', 300), ('all', NULL)) AS ranges (range_name, span_s)
  ON span_s IS NULL OR stamp_us BETWEEN clock_us - span_s * 1000000 AND clock_us
