-- Rows written per dimension export.
SELECT 'dim_stops' AS table_name, count(*) AS rows_written FROM stops
UNION ALL SELECT 'dim_routes', count(*) FROM routes
