-- Stored warehouse tables keep the row counts of their sources.
SELECT 'dim_stops' AS table_name, count(*) AS rows FROM stops
UNION ALL SELECT 'dim_routes' AS table_name, count(*) AS rows FROM routes
UNION ALL SELECT 'dim_calendar' AS table_name, count(*) AS rows FROM calendar
UNION ALL SELECT 'dim_trips' AS table_name, count(*) AS rows FROM trips
UNION ALL SELECT 'fact_stop_times' AS table_name, count(*) AS rows FROM stop_times
