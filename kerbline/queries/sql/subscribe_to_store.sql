WITH written AS (
    SELECT f[1] || ' ' || f[3] AS record_key, arg_max(concat_ws(' ', f[2], f[4], f[5], f[6], f[7]), seq) AS record_value
    FROM (SELECT seq, string_split(payload, ',') AS f FROM messages WHERE kind = 'message')
    WHERE len(f) >= 7
    GROUP BY ALL
)
SELECT * FROM written
UNION ALL
SELECT record_key, record_value FROM keyed_records ANTI JOIN written USING (record_key)
