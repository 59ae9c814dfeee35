WITH arrivals AS (
  SELECT base64url, vehicle_id, trip_id, start_date, route_id, current_stop_sequence AS seq, stop_id, min(timestamp) AS at
  FROM vehicle_positions
  WHERE current_status = 1 AND timestamp - feed_timestamp <= 86400 AND vehicle_id IS NOT NULL AND trip_id IS NOT NULL
    AND start_date IS NOT NULL AND stop_id IS NOT NULL AND current_stop_sequence IS NOT NULL
  GROUP BY ALL)
SELECT a.base64url, a.route_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, CAST(a.at % 86400 // 3600 AS INTEGER) AS hour,
  count(*) AS runs, avg(b.at - a.at) AS avg_s, median(b.at - a.at) AS median_s
FROM arrivals a JOIN arrivals b ON a.base64url = b.base64url AND a.vehicle_id = b.vehicle_id AND a.trip_id = b.trip_id
  AND a.start_date = b.start_date AND a.route_id IS NOT DISTINCT FROM b.route_id AND b.seq = a.seq + 1 AND b.at >= a.at
GROUP BY ALL
