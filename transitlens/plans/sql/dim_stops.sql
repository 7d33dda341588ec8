-- Stop dimension.
SELECT stop_id, stop_name, stop_lat AS latitude, stop_lon AS longitude FROM stops
