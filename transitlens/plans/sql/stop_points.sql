-- Stop positions.
SELECT stop_lat AS lat, stop_lon AS lon FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
