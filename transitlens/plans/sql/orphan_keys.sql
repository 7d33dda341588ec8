-- Every orphan key value.
SELECT 'stop_times.stop_id' AS child, 'stops.stop_id' AS parent, CAST(x.k AS VARCHAR) AS key_value FROM (SELECT DISTINCT stop_id AS k FROM stop_times) x WHERE x.k IS NULL OR x.k NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL)
UNION ALL SELECT 'stop_times.trip_id' AS child, 'trips.trip_id' AS parent, CAST(x.k AS VARCHAR) AS key_value FROM (SELECT DISTINCT trip_id AS k FROM stop_times) x WHERE x.k IS NULL OR x.k NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL)
UNION ALL SELECT 'trips.route_id' AS child, 'routes.route_id' AS parent, CAST(x.k AS VARCHAR) AS key_value FROM (SELECT DISTINCT route_id AS k FROM trips) x WHERE x.k IS NULL OR x.k NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL)
UNION ALL SELECT 'trips.service_id' AS child, 'calendar.service_id' AS parent, CAST(x.k AS VARCHAR) AS key_value FROM (SELECT DISTINCT service_id AS k FROM trips) x WHERE x.k IS NULL OR x.k NOT IN (SELECT service_id FROM calendar WHERE service_id IS NOT NULL)
UNION ALL SELECT 'trips.shape_id' AS child, 'shapes.shape_id' AS parent, CAST(x.k AS VARCHAR) AS key_value FROM (SELECT DISTINCT shape_id AS k FROM trips WHERE shape_id IS NOT NULL) x WHERE x.k IS NULL OR x.k NOT IN (SELECT shape_id FROM shapes WHERE shape_id IS NOT NULL)
