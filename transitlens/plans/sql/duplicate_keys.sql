-- Surplus repeated key values.
SELECT 'stops' AS table_name, 'stop_id' AS key_columns, (SELECT count(*) FROM stops) - (SELECT count(*) FROM (SELECT DISTINCT stop_id FROM stops)) AS duplicates
UNION ALL SELECT 'trips' AS table_name, 'trip_id' AS key_columns, (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT trip_id FROM trips)) AS duplicates
UNION ALL SELECT 'routes' AS table_name, 'route_id' AS key_columns, (SELECT count(*) FROM routes) - (SELECT count(*) FROM (SELECT DISTINCT route_id FROM routes)) AS duplicates
UNION ALL SELECT 'stop_times' AS table_name, 'trip_id,stop_sequence' AS key_columns, (SELECT count(*) FROM stop_times) - (SELECT count(*) FROM (SELECT DISTINCT trip_id, stop_sequence FROM stop_times)) AS duplicates
