-- Bounding box of stop coordinates.
SELECT min(CASE WHEN NOT isnan(stop_lat) THEN stop_lat END) AS lat_min,
       max(CASE WHEN NOT isnan(stop_lat) THEN stop_lat END) AS lat_max,
       min(CASE WHEN NOT isnan(stop_lon) THEN stop_lon END) AS lon_min,
       max(CASE WHEN NOT isnan(stop_lon) THEN stop_lon END) AS lon_max
FROM stops
