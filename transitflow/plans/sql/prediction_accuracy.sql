WITH owners AS (SELECT DISTINCT agency_id, system_id, base64url FROM feed_inventory),
seen AS (
  SELECT agency_id, system_id, trip_id, start_date, current_stop_sequence AS seq, stop_id, min(timestamp) AS reached
  FROM vehicle_positions JOIN owners USING (base64url)
  WHERE current_status = 1 AND timestamp - feed_timestamp <= 86400
  GROUP BY ALL),
made AS (
  SELECT DISTINCT agency_id, system_id, trip_id, start_date, stop_sequence AS seq, stop_id, route_id, feed_timestamp, arrival_time
  FROM trip_updates JOIN owners USING (base64url)
  WHERE arrival_time <> 0 AND feed_timestamp IS NOT NULL)
SELECT m.agency_id, m.system_id, m.route_id, (reached - feed_timestamp) // 300 * 5 AS lead_min, count(*) AS predictions,
  avg(arrival_time - reached) AS mean_error_s, avg(abs(arrival_time - reached)) AS mean_abs_error_s
FROM made m JOIN seen s ON m.agency_id = s.agency_id AND m.system_id IS NOT DISTINCT FROM s.system_id AND m.trip_id = s.trip_id
  AND m.start_date IS NOT DISTINCT FROM s.start_date AND m.seq = s.seq AND m.stop_id = s.stop_id AND reached >= feed_timestamp
GROUP BY ALL
