-- Dashboard figures from the exported tables.
WITH fact AS (
    SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time, arrival_sec, departure_sec,
           CAST((arrival_sec // 3600) % 24 AS INTEGER) AS hour_of_day
    FROM (
        SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time,
               CASE WHEN regexp_full_match(arrival_time, '\s*[0-9]+\s*:\s*[0-9]+\s*:\s*[0-9]+\s*')
           THEN TRY_CAST(regexp_replace(split_part(arrival_time, ':', 1), '\s', '', 'g') AS BIGINT) * 3600
              + TRY_CAST(regexp_replace(split_part(arrival_time, ':', 2), '\s', '', 'g') AS BIGINT) * 60
              + TRY_CAST(regexp_replace(split_part(arrival_time, ':', 3), '\s', '', 'g') AS BIGINT) END AS arrival_sec,
               CASE WHEN regexp_full_match(departure_time, '\s*[0-9]+\s*:\s*[0-9]+\s*:\s*[0-9]+\s*')
           THEN TRY_CAST(regexp_replace(split_part(departure_time, ':', 1), '\s', '', 'g') AS BIGINT) * 3600
              + TRY_CAST(regexp_replace(split_part(departure_time, ':', 2), '\s', '', 'g') AS BIGINT) * 60
              + TRY_CAST(regexp_replace(split_part(departure_time, ':', 3), '\s', '', 'g') AS BIGINT) END AS departure_sec
        FROM stop_times
    ) parsed
),
peak AS (
    SELECT f.trip_id, f.stop_id, f.arrival_sec, f.hour_of_day, t.route_id, r.route_short_name, r.route_long_name
    FROM fact f
    JOIN trips t ON f.trip_id = t.trip_id
    JOIN routes r ON t.route_id = r.route_id
    WHERE f.hour_of_day IN (7, 8, 9, 17, 18, 19)
),
headways AS (
    SELECT route_id, route_short_name, route_long_name, stop_id, trip_id, arrival_sec, prev_arrival,
           (arrival_sec - prev_arrival) / 60.0::DOUBLE AS headway_min
    FROM (
        SELECT *, LAG(arrival_sec) OVER (PARTITION BY route_id, stop_id ORDER BY arrival_sec, trip_id) AS prev_arrival
        FROM peak
    ) x
    WHERE prev_arrival IS NOT NULL
),
stats AS (
    SELECT route_id, route_short_name, route_long_name,
           avg(headway_min) AS avg_headway_min,
           coalesce(stddev_samp(headway_min), 0.0) AS headway_std,
           count(DISTINCT trip_id) AS peak_trip_count,
           count(DISTINCT stop_id) AS stops_served
    FROM headways
    WHERE route_short_name IS NOT NULL AND route_long_name IS NOT NULL
    GROUP BY route_id, route_short_name, route_long_name
),
calls AS (
    SELECT trip_id, stop_sequence, stop_id,
           LEAD(stop_id) OVER w AS next_stop_id,
           LEAD(departure_sec) OVER w - departure_sec AS travel_sec,
           LEAD(1) OVER w IS NOT NULL AS has_next
    FROM fact
    WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence, departure_sec NULLS LAST, stop_id)
),
pairs AS (SELECT * FROM calls WHERE has_next),
hops AS (SELECT trip_id, stop_sequence, stop_id, next_stop_id, travel_sec FROM pairs WHERE travel_sec > 0),
edges AS (
    SELECT stop_id AS source, next_stop_id AS target, CAST(median(travel_sec) AS DOUBLE) AS weight,
           count(*) AS observations
    FROM hops GROUP BY stop_id, next_stop_id
)
SELECT 'stops' AS metric, CAST(count(*) AS DOUBLE) AS value FROM stops
UNION ALL SELECT 'routes_scored', CAST(count(*) AS DOUBLE) FROM stats
UNION ALL SELECT 'median_wait_min', CAST(median(avg_headway_min) AS DOUBLE) FROM stats
UNION ALL SELECT 'routes_' || CASE WHEN route_type = 3 THEN 'Bus' ELSE 'Other' END, CAST(count(*) AS DOUBLE) FROM routes GROUP BY 1
UNION ALL SELECT 'graph_nodes', CAST(count(*) AS DOUBLE) FROM (SELECT source FROM edges UNION SELECT target FROM edges)
UNION ALL SELECT 'graph_edges', CAST(count(*) AS DOUBLE) FROM edges
