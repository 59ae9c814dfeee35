-- Distinct alerts and rows per alert feed, UTC day and effect.
SELECT base64url, DATE '1970-01-01' + CAST(floor(feed_timestamp / 86400) AS INTEGER) AS date, effect,
       count(DISTINCT entity_id) AS alerts, count(*) AS rows
FROM service_alerts GROUP BY 1, 2, 3
