WITH listed AS $load_road_file
SELECT listed.*,
       CASE WHEN roads.length IS NULL THEN 'inserted' WHEN listed = roads THEN 'unchanged' ELSE 'updated' END AS action
FROM listed LEFT JOIN roads ON listed.road_name = roads.road_name
UNION ALL
SELECT *, 'kept' FROM roads ANTI JOIN listed USING (road_name)
