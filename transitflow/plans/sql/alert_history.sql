-- One record per service alert.
WITH s AS (
    SELECT base64url, entity_id, min(feed_timestamp) AS f, max(feed_timestamp) AS l,
           count(DISTINCT feed_timestamp) AS snapshots,
           count(DISTINCT (agency_id, route_id, route_type, stop_id, trip_id, trip_route_id, trip_direction_id)) AS informed_entities,
           min(active_period_start) AS st, max(active_period_end) AS en,
           count(*) FILTER (WHERE active_period_end IS NULL) AS open_ends
    FROM service_alerts GROUP BY ALL),
h AS (SELECT base64url, entity_id, feed_timestamp, min(header_text) AS header_text FROM service_alerts
      WHERE header_text IS NOT NULL GROUP BY ALL)
SELECT s.base64url, s.entity_id, epoch_ms(s.f * 1000) AS first_seen, epoch_ms(s.l * 1000) AS last_seen,
       s.snapshots, s.informed_entities, epoch_ms(s.st * 1000) AS active_start,
       CASE WHEN s.open_ends = 0 THEN epoch_ms(s.en * 1000) END AS active_end, h.header_text
FROM s LEFT JOIN h ON h.base64url = s.base64url AND h.entity_id IS NOT DISTINCT FROM s.entity_id AND h.feed_timestamp = s.l
