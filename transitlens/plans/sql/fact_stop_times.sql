-- Fact rows: seconds of each time text and the wrapped hour.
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
)
SELECT * FROM fact
