-- Every well-formed data line of every polled list, with each column that a dashboard uses.
WITH split AS (
    SELECT seq, site_id, list_name, stamp_us, string_split(lines[1], ',') AS header,
           string_split(unnest(lines), ',') AS fields, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM list_payloads)
), cells AS (
    SELECT *, unnest(header) AS name, nullif(unnest(fields), '') AS text, generate_subscripts(header, 1) AS place
    FROM split
    WHERE line_no > 1 AND fields <> [''] AND len(fields) = len(header)
), typed AS (
    SELECT *,
           CASE WHEN text IN ('True', '1') THEN true WHEN text IN ('False', '0') THEN false END AS flag,
           CASE WHEN regexp_full_match(text, '-?[0-9]{1,9}') THEN text::BIGINT END AS whole,
           CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN text::DOUBLE END AS number
    FROM cells
    WHERE place = list_position(header, name)
)
SELECT seq, site_id, list_name, stamp_us, line_no,
       max(text) FILTER (name = 'car_plate') AS car_plate,
       max(text) FILTER (name = 'road_name') AS road_name,
       max(number) FILTER (name = 'speed') AS speed,
       max(number) FILTER (name = 'mean_speed') AS mean_speed,
       max(number) FILTER (name = 'avg_traversal_time') AS avg_traversal_time,
       max(whole) FILTER (name = 'n_roads') AS n_roads,
       max(whole) FILTER (name = 'n_accidents') AS n_accidents,
       max(flag) FILTER (name = 'collision_risk') AS collision_risk,
       max(flag) FILTER (name = 'dangerous_driving') AS dangerous_driving
FROM typed
GROUP BY ALL
