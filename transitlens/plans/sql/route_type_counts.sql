-- Routes per type label.
SELECT CASE WHEN route_type = 3 THEN 'Bus' ELSE 'Other' END AS "Type", count(*) AS "Routes"
FROM routes GROUP BY 1
