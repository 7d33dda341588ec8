-- Surplus fully repeated rows per table.
SELECT 'agency' AS table_name, (SELECT count(*) FROM agency) - (SELECT count(*) FROM (SELECT DISTINCT * FROM agency)) AS duplicates
UNION ALL SELECT 'feed_info' AS table_name, (SELECT count(*) FROM feed_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_info)) AS duplicates
UNION ALL SELECT 'calendar' AS table_name, (SELECT count(*) FROM calendar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar)) AS duplicates
UNION ALL SELECT 'routes' AS table_name, (SELECT count(*) FROM routes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)) AS duplicates
UNION ALL SELECT 'stops' AS table_name, (SELECT count(*) FROM stops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stops)) AS duplicates
UNION ALL SELECT 'trips' AS table_name, (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS duplicates
UNION ALL SELECT 'stop_times' AS table_name, (SELECT count(*) FROM stop_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_times)) AS duplicates
UNION ALL SELECT 'shapes' AS table_name, (SELECT count(*) FROM shapes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shapes)) AS duplicates
