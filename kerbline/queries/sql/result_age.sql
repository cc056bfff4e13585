SELECT site_id, result_kind, result_name, stamp_us,
       coalesce(round_even((epoch_us(polled_at) - stamp_us) / 1e6, 0), 0)::BIGINT AS age_s
FROM (
    SELECT seq, site_id, polled_at, stamp_us, 'count' AS result_kind, metric AS result_name FROM metric_polls
    UNION ALL
    SELECT seq, site_id, polled_at, stamp_us, 'list', list_name FROM list_payloads
)
QUALIFY row_number() OVER (PARTITION BY site_id, result_kind, result_name ORDER BY seq DESC) = 1
