-- Distinct alerts active per route and UTC day over the archived folder-date span.
WITH p AS (SELECT DISTINCT base64url, entity_id, route_id, active_period_start AS s, active_period_end AS e
           FROM service_alerts WHERE route_id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM service_alerts)
SELECT p.base64url, p.route_id, d.day, count(DISTINCT p.entity_id) AS active_alerts
FROM p JOIN d
  ON (p.s IS NULL OR p.s < epoch(d.day) + 86400) AND (p.e IS NULL OR p.e > epoch(d.day))
GROUP BY ALL
