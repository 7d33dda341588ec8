-- The 20 stops with the most calls.
WITH names AS (SELECT stop_id, min(stop_name) AS stop_name FROM stops GROUP BY stop_id),
ranked AS (
    SELECT stop_id, count(*) AS stop_events, count(DISTINCT trip_id) AS trips,
           ROW_NUMBER() OVER (ORDER BY count(*) DESC, stop_id) AS rnk
    FROM stop_times GROUP BY stop_id
),
route_counts AS (
    SELECT st.stop_id, count(DISTINCT t.route_id) AS routes
    FROM stop_times st JOIN trips t ON st.trip_id = t.trip_id GROUP BY st.stop_id
)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.stop_id, r.stop_events, r.trips, coalesce(rc.routes, 0) AS routes,
       n.stop_name
FROM ranked r LEFT JOIN route_counts rc ON r.stop_id = rc.stop_id
LEFT JOIN names n ON r.stop_id = n.stop_id WHERE r.rnk <= 20
