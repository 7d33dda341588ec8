-- Route dimension with the type label.
SELECT route_id, route_short_name, route_long_name,
       CASE WHEN route_type = 3 THEN 'Bus' ELSE 'Other' END AS route_type_desc
FROM routes
