WITH owners AS (SELECT DISTINCT agency_id, system_id, base64url FROM feed_inventory),
pings AS (
  SELECT DISTINCT agency_id, system_id, vehicle_id, trip_id, start_date, current_stop_sequence, timestamp
  FROM vehicle_positions JOIN owners USING (base64url)
  WHERE trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL AND timestamp IS NOT NULL),
told AS (
  SELECT agency_id, system_id, trip_id, start_date, stop_sequence, feed_timestamp, min(arrival_delay) AS delay
  FROM trip_updates JOIN owners USING (base64url)
  WHERE arrival_delay IS NOT NULL AND feed_timestamp IS NOT NULL
  GROUP BY ALL)
SELECT p.*, arg_max(delay, feed_timestamp) AS schedule_deviation, max(feed_timestamp) AS known_since
FROM pings p LEFT JOIN told t ON p.agency_id = t.agency_id AND p.system_id IS NOT DISTINCT FROM t.system_id AND p.trip_id = t.trip_id
  AND p.start_date IS NOT DISTINCT FROM t.start_date AND p.current_stop_sequence = t.stop_sequence AND t.feed_timestamp <= p.timestamp
GROUP BY ALL
