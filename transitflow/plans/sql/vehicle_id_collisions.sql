-- Vehicle ids reported by more than one feed.
SELECT vehicle_id, count(DISTINCT feed_url) AS feeds, count(*) AS rows
FROM vehicle_positions WHERE vehicle_id IS NOT NULL AND feed_url IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT feed_url) >= 2
