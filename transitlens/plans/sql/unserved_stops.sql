-- Stop ids no call names.
WITH names AS (SELECT stop_id, min(stop_name) AS stop_name FROM stops GROUP BY stop_id)
SELECT stop_id, stop_name FROM names WHERE stop_id NOT IN (SELECT stop_id FROM stop_times)
