-- Peak headways per window and service day.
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
headways_split AS (
    SELECT route_id, route_short_name, route_long_name, stop_id, trip_id, arrival_sec, prev_arrival,
           (arrival_sec - prev_arrival) / 60.0::DOUBLE AS headway_min, peak_window, service_day
    FROM (
        SELECT *, LAG(arrival_sec) OVER (PARTITION BY route_id, stop_id, peak_window, service_day
                                         ORDER BY arrival_sec, trip_id) AS prev_arrival
        FROM (SELECT *, CASE WHEN hour_of_day < 10 THEN 'morning' ELSE 'evening' END AS peak_window,
                     CAST(floor(arrival_sec / 86400) AS BIGINT) AS service_day
              FROM peak) tagged
    ) x
    WHERE prev_arrival IS NOT NULL
)
SELECT * FROM headways_split
