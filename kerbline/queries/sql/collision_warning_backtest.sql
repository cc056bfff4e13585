WITH rules(rule_name) AS (VALUES ('original'), ('two_second')), crashes AS $crash_events, lined_up AS (
    SELECT *, lag(car_length) OVER lane AS p, lag(speed) OVER lane AS v FROM $second_snapshots
    WINDOW lane AS (PARTITION BY second, road_name, car_lane ORDER BY car_length, car_plate)
), warnings AS (
    SELECT road_name, rule_name, car_plate, (second + 1) * 1000000 AS warned_us FROM lined_up, rules
    WHERE IF(rule_name = 'original', v < 0 OR v > 0 AND p + 2e-6 * v >= car_length, v > 0 AND p + 2 * v >= car_length)
), hits AS (
    SELECT * FROM warnings JOIN crashes USING (road_name)
    WHERE list_contains(plates, car_plate) AND start_us - warned_us BETWEEN 0 AND 10000000
), foreseen AS (
    SELECT road_name, rule_name, max(start_us - warned_us) / 1e6 AS lead_s FROM hits
    GROUP BY road_name, rule_name, car_lane, car_length, start_us
)
SELECT r.road_name, k.rule_name,
       (SELECT count(*) FROM warnings WHERE road_name = r.road_name AND rule_name = k.rule_name) AS n_warnings,
       (SELECT count(DISTINCT (car_plate, warned_us)) FROM hits
        WHERE road_name = r.road_name AND rule_name = k.rule_name) AS n_confirmed,
       (SELECT count(*) FROM crashes WHERE road_name = r.road_name) AS n_crashes,
       (SELECT count(*) FROM foreseen WHERE road_name = r.road_name AND rule_name = k.rule_name) AS n_foreseen,
       (SELECT avg(lead_s) FROM foreseen WHERE road_name = r.road_name AND rule_name = k.rule_name) AS mean_lead_s
FROM (SELECT road_name FROM warnings UNION SELECT road_name FROM crashes) r, rules k
