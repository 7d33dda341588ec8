-- Distinct stops per 0.01-degree cell.
SELECT CAST(floor(stop_lat / 0.01::DOUBLE) AS BIGINT) AS cell_lat, CAST(floor(stop_lon / 0.01::DOUBLE) AS BIGINT) AS cell_lon,
       count(DISTINCT stop_id) AS stops
FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL GROUP BY ALL
