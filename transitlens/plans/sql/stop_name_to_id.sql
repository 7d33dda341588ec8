-- Largest id per exact name.
SELECT stop_name, max(stop_id) AS stop_id, count(DISTINCT stop_id) AS stop_ids
FROM stops WHERE stop_name IS NOT NULL GROUP BY stop_name
