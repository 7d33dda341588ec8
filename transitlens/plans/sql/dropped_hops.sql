-- Pairs dropped by reason.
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
calls AS (
    SELECT trip_id, stop_sequence, stop_id,
           LEAD(stop_id) OVER w AS next_stop_id,
           LEAD(departure_sec) OVER w - departure_sec AS travel_sec,
           LEAD(1) OVER w IS NOT NULL AS has_next
    FROM fact
    WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence, departure_sec NULLS LAST, stop_id)
),
pairs AS (SELECT * FROM calls WHERE has_next),
hops AS (SELECT trip_id, stop_sequence, stop_id, next_stop_id, travel_sec FROM pairs WHERE travel_sec > 0)
SELECT 'zero' AS reason, count(*) FILTER (WHERE travel_sec = 0) AS pairs FROM pairs
UNION ALL SELECT 'negative', count(*) FILTER (WHERE travel_sec < 0) FROM pairs
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE travel_sec IS NULL) FROM pairs
