-- Label of every called stop id.
WITH names AS (SELECT stop_id, min(stop_name) AS stop_name FROM stops GROUP BY stop_id)
SELECT s.stop_id, coalesce(n.stop_name, CAST(s.stop_id AS VARCHAR)) AS label
FROM (SELECT DISTINCT stop_id FROM stop_times) s LEFT JOIN names n ON s.stop_id = n.stop_id
