-- Network size.
SELECT (SELECT count(DISTINCT route_id) FROM routes) AS total_routes,
       (SELECT count(DISTINCT stop_id) FROM stops) AS total_stops,
       (SELECT count(DISTINCT trip_id) FROM trips) AS total_trips,
       (SELECT count(*) FROM stop_times) AS stop_time_records,
       CAST((SELECT count(*) FROM stop_times) AS DOUBLE) / NULLIF((SELECT count(DISTINCT trip_id) FROM trips), 0)
           AS avg_stops_per_trip
