-- Rows read per table.
SELECT 'agency' AS table_name, count(*) AS rows FROM agency
UNION ALL SELECT 'feed_info' AS table_name, count(*) AS rows FROM feed_info
UNION ALL SELECT 'calendar' AS table_name, count(*) AS rows FROM calendar
UNION ALL SELECT 'routes' AS table_name, count(*) AS rows FROM routes
UNION ALL SELECT 'stops' AS table_name, count(*) AS rows FROM stops
UNION ALL SELECT 'trips' AS table_name, count(*) AS rows FROM trips
UNION ALL SELECT 'stop_times' AS table_name, count(*) AS rows FROM stop_times
UNION ALL SELECT 'shapes' AS table_name, count(*) AS rows FROM shapes
