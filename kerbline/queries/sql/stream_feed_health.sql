WITH fields AS (
    SELECT seq, received_at, string_split(payload, ',') AS f,
           ['time_us', 'road_name', 'car_plate', 'car_lane', 'car_length', 'road_length', 'speed_limit'] AS names,
           ['[0-9]{1,10}(\.[0-9]+)?', '(?s).+', '(?s).+'] || repeat(['-?[0-9]{1,9}'], 4) AS patterns
    FROM messages
    WHERE kind = 'message'
), checked AS (
    SELECT *, list_filter(range(1, 8), lambda n: f[n] IS NULL OR NOT regexp_full_match(f[n], patterns[n]))[1] AS fault
    FROM fields
)
SELECT floor(epoch_us(received_at) / 60e6)::BIGINT * 60000000 AS minute_us,
       coalesce(if(f[fault] IS NULL, 'missing ', 'unreadable ') || names[fault], 'valid') AS verdict,
       count(*) AS n_messages,
       max(epoch_us(received_at) - time_us) AS max_delay_us
FROM checked LEFT JOIN $valid_messages USING (seq)
GROUP BY ALL
