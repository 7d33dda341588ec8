-- Columns with missing values; NaN counts as missing.
SELECT * FROM (
SELECT 'agency' AS table_name, 'agency_id' AS column_name, count(*) FILTER (WHERE agency_id IS NULL) AS null_count FROM agency
UNION ALL SELECT 'agency' AS table_name, 'agency_name' AS column_name, count(*) FILTER (WHERE agency_name IS NULL) AS null_count FROM agency
UNION ALL SELECT 'agency' AS table_name, 'agency_url' AS column_name, count(*) FILTER (WHERE agency_url IS NULL) AS null_count FROM agency
UNION ALL SELECT 'agency' AS table_name, 'agency_timezone' AS column_name, count(*) FILTER (WHERE agency_timezone IS NULL) AS null_count FROM agency
UNION ALL SELECT 'agency' AS table_name, 'agency_lang' AS column_name, count(*) FILTER (WHERE agency_lang IS NULL) AS null_count FROM agency
UNION ALL SELECT 'agency' AS table_name, 'agency_phone' AS column_name, count(*) FILTER (WHERE agency_phone IS NULL) AS null_count FROM agency
UNION ALL SELECT 'feed_info' AS table_name, 'feed_publisher_name' AS column_name, count(*) FILTER (WHERE feed_publisher_name IS NULL) AS null_count FROM feed_info
UNION ALL SELECT 'feed_info' AS table_name, 'feed_publisher_url' AS column_name, count(*) FILTER (WHERE feed_publisher_url IS NULL) AS null_count FROM feed_info
UNION ALL SELECT 'feed_info' AS table_name, 'feed_lang' AS column_name, count(*) FILTER (WHERE feed_lang IS NULL) AS null_count FROM feed_info
UNION ALL SELECT 'feed_info' AS table_name, 'feed_start_date' AS column_name, count(*) FILTER (WHERE feed_start_date IS NULL) AS null_count FROM feed_info
UNION ALL SELECT 'feed_info' AS table_name, 'feed_end_date' AS column_name, count(*) FILTER (WHERE feed_end_date IS NULL) AS null_count FROM feed_info
UNION ALL SELECT 'feed_info' AS table_name, 'feed_version' AS column_name, count(*) FILTER (WHERE feed_version IS NULL) AS null_count FROM feed_info
UNION ALL SELECT 'feed_info' AS table_name, 'feed_contact_url' AS column_name, count(*) FILTER (WHERE feed_contact_url IS NULL) AS null_count FROM feed_info
UNION ALL SELECT 'calendar' AS table_name, 'service_id' AS column_name, count(*) FILTER (WHERE service_id IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'monday' AS column_name, count(*) FILTER (WHERE monday IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'tuesday' AS column_name, count(*) FILTER (WHERE tuesday IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'wednesday' AS column_name, count(*) FILTER (WHERE wednesday IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'thursday' AS column_name, count(*) FILTER (WHERE thursday IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'friday' AS column_name, count(*) FILTER (WHERE friday IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'saturday' AS column_name, count(*) FILTER (WHERE saturday IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'sunday' AS column_name, count(*) FILTER (WHERE sunday IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'calendar' AS table_name, 'end_date' AS column_name, count(*) FILTER (WHERE end_date IS NULL) AS null_count FROM calendar
UNION ALL SELECT 'routes' AS table_name, 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS null_count FROM routes
UNION ALL SELECT 'routes' AS table_name, 'agency_id' AS column_name, count(*) FILTER (WHERE agency_id IS NULL) AS null_count FROM routes
UNION ALL SELECT 'routes' AS table_name, 'route_short_name' AS column_name, count(*) FILTER (WHERE route_short_name IS NULL) AS null_count FROM routes
UNION ALL SELECT 'routes' AS table_name, 'route_long_name' AS column_name, count(*) FILTER (WHERE route_long_name IS NULL) AS null_count FROM routes
UNION ALL SELECT 'routes' AS table_name, 'route_type' AS column_name, count(*) FILTER (WHERE route_type IS NULL) AS null_count FROM routes
UNION ALL SELECT 'routes' AS table_name, 'route_color' AS column_name, count(*) FILTER (WHERE route_color IS NULL) AS null_count FROM routes
UNION ALL SELECT 'stops' AS table_name, 'stop_id' AS column_name, count(*) FILTER (WHERE stop_id IS NULL) AS null_count FROM stops
UNION ALL SELECT 'stops' AS table_name, 'stop_code' AS column_name, count(*) FILTER (WHERE stop_code IS NULL) AS null_count FROM stops
UNION ALL SELECT 'stops' AS table_name, 'stop_name' AS column_name, count(*) FILTER (WHERE stop_name IS NULL) AS null_count FROM stops
UNION ALL SELECT 'stops' AS table_name, 'stop_lat' AS column_name, count(*) FILTER (WHERE stop_lat IS NULL OR isnan(stop_lat)) AS null_count FROM stops
UNION ALL SELECT 'stops' AS table_name, 'stop_lon' AS column_name, count(*) FILTER (WHERE stop_lon IS NULL OR isnan(stop_lon)) AS null_count FROM stops
UNION ALL SELECT 'stops' AS table_name, 'zone_id' AS column_name, count(*) FILTER (WHERE zone_id IS NULL) AS null_count FROM stops
UNION ALL SELECT 'stops' AS table_name, 'wheelchair_boarding' AS column_name, count(*) FILTER (WHERE wheelchair_boarding IS NULL) AS null_count FROM stops
UNION ALL SELECT 'trips' AS table_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS null_count FROM trips
UNION ALL SELECT 'trips' AS table_name, 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS null_count FROM trips
UNION ALL SELECT 'trips' AS table_name, 'service_id' AS column_name, count(*) FILTER (WHERE service_id IS NULL) AS null_count FROM trips
UNION ALL SELECT 'trips' AS table_name, 'trip_headsign' AS column_name, count(*) FILTER (WHERE trip_headsign IS NULL) AS null_count FROM trips
UNION ALL SELECT 'trips' AS table_name, 'direction_id' AS column_name, count(*) FILTER (WHERE direction_id IS NULL) AS null_count FROM trips
UNION ALL SELECT 'trips' AS table_name, 'shape_id' AS column_name, count(*) FILTER (WHERE shape_id IS NULL) AS null_count FROM trips
UNION ALL SELECT 'stop_times' AS table_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'arrival_time' AS column_name, count(*) FILTER (WHERE arrival_time IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'departure_time' AS column_name, count(*) FILTER (WHERE departure_time IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'stop_id' AS column_name, count(*) FILTER (WHERE stop_id IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'stop_sequence' AS column_name, count(*) FILTER (WHERE stop_sequence IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'stop_headsign' AS column_name, count(*) FILTER (WHERE stop_headsign IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'pickup_type' AS column_name, count(*) FILTER (WHERE pickup_type IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'drop_off_type' AS column_name, count(*) FILTER (WHERE drop_off_type IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'shape_dist_traveled' AS column_name, count(*) FILTER (WHERE shape_dist_traveled IS NULL OR isnan(shape_dist_traveled)) AS null_count FROM stop_times
UNION ALL SELECT 'stop_times' AS table_name, 'timepoint' AS column_name, count(*) FILTER (WHERE timepoint IS NULL) AS null_count FROM stop_times
UNION ALL SELECT 'shapes' AS table_name, 'shape_id' AS column_name, count(*) FILTER (WHERE shape_id IS NULL) AS null_count FROM shapes
UNION ALL SELECT 'shapes' AS table_name, 'shape_pt_lat' AS column_name, count(*) FILTER (WHERE shape_pt_lat IS NULL OR isnan(shape_pt_lat)) AS null_count FROM shapes
UNION ALL SELECT 'shapes' AS table_name, 'shape_pt_lon' AS column_name, count(*) FILTER (WHERE shape_pt_lon IS NULL OR isnan(shape_pt_lon)) AS null_count FROM shapes
UNION ALL SELECT 'shapes' AS table_name, 'shape_pt_sequence' AS column_name, count(*) FILTER (WHERE shape_pt_sequence IS NULL) AS null_count FROM shapes
UNION ALL SELECT 'shapes' AS table_name, 'shape_dist_traveled' AS column_name, count(*) FILTER (WHERE shape_dist_traveled IS NULL OR isnan(shape_dist_traveled)) AS null_count FROM shapes
) WHERE null_count > 0
