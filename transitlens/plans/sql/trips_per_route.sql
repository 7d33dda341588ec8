-- Trips and calls per route.
WITH trip_routes AS (SELECT DISTINCT trip_id, route_id FROM trips),
calls AS (SELECT trip_id, count(*) AS calls FROM stop_times GROUP BY trip_id)
SELECT r.route_id, count(tr.trip_id) AS trips, CAST(coalesce(sum(c.calls), 0) AS BIGINT) AS calls
FROM (SELECT DISTINCT route_id FROM routes) r
LEFT JOIN trip_routes tr ON r.route_id = tr.route_id
LEFT JOIN calls c ON tr.trip_id = c.trip_id
GROUP BY r.route_id
