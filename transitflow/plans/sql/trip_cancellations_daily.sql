-- Canceled and added trips and skipped stops per feed, route and service day.
SELECT base64url, route_id, start_date,
       count(DISTINCT trip_id) FILTER (WHERE schedule_relationship = 3) AS canceled_trips,
       count(DISTINCT trip_id) FILTER (WHERE schedule_relationship = 1) AS added_trips,
       count(DISTINCT (trip_id, stop_sequence)) FILTER (
           WHERE stop_schedule_relationship = 1 AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL) AS skipped_stops
FROM trip_updates GROUP BY ALL
