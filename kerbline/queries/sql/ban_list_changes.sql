WITH polls AS (
    SELECT site_id, seq, stamp_us, lag(seq) OVER (PARTITION BY site_id ORDER BY seq) AS seq_before
    FROM list_payloads
    WHERE list_name = 'list_banned_cars' AND csv_text IS NOT NULL
), listed AS (
    SELECT DISTINCT seq AS list_seq, car_plate
    FROM $list_lines
    WHERE list_name = 'list_banned_cars' AND car_plate IS NOT NULL
)
SELECT site_id, seq, car_plate, CASE WHEN max(list_seq) = seq THEN 'banned' ELSE 'released' END AS change, stamp_us
FROM polls JOIN listed ON list_seq IN (seq, seq_before)
GROUP BY site_id, seq, car_plate, stamp_us
HAVING count(*) = 1
