-- Distinct stop names in code-point order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY stop_name) AS INTEGER) AS position, stop_name
FROM (SELECT DISTINCT stop_name FROM stops WHERE stop_name IS NOT NULL) n
