WITH RECURSIVE flows AS $road_transfers, links AS (
    SELECT from_road AS a, to_road AS b FROM flows UNION ALL SELECT to_road, from_road FROM flows
), reaches (road_name, other) AS (
    SELECT road_name, road_name FROM (SELECT road_name FROM roads UNION SELECT a FROM links)
    UNION
    SELECT road_name, b FROM reaches JOIN links ON a = other
)
SELECT road_name, min(other) AS network, count(*) AS n_roads FROM reaches GROUP BY road_name
