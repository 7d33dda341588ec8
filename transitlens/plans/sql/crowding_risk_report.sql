-- The stored risk table holds the route risk rows.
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
scored AS (
    SELECT s.*,
           (avg_headway_min - b.a_min) / (b.a_max - b.a_min + 1e-9) AS headway_score,
           (headway_std - b.s_min) / (b.s_max - b.s_min + 1e-9) AS variability_score
    FROM stats s, (SELECT min(avg_headway_min) a_min, max(avg_headway_min) a_max,
                          min(headway_std) s_min, max(headway_std) s_max FROM stats) b
),
risk AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY round(crowding_risk_score, 9) DESC, route_id,
                                     route_short_name, route_long_name) AS INTEGER) AS risk_rank
    FROM (SELECT *, 0.7 * headway_score + 0.3 * variability_score AS crowding_risk_score FROM scored) x
)
SELECT route_id, route_short_name, route_long_name, avg_headway_min, headway_std, peak_trip_count, stops_served, headway_score, variability_score, crowding_risk_score, risk_rank FROM risk
