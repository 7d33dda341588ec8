-- Names carried by several ids.
SELECT stop_name, count(DISTINCT stop_id) AS stop_ids, list(DISTINCT stop_id ORDER BY stop_id) AS ids
FROM stops WHERE stop_name IS NOT NULL GROUP BY stop_name HAVING count(DISTINCT stop_id) >= 2
