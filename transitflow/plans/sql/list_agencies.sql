-- Agencies and named systems with first-listed name, feed count and date range.
SELECT 'agency' AS level, agency_id, CAST(NULL AS VARCHAR) AS system_id,
       first(agency_name ORDER BY list_position) AS name,
       count(DISTINCT (system_id, feed_type)) AS feed_count,
       min(CAST(date_min AS DATE)) AS date_min, max(CAST(date_max AS DATE)) AS date_max
FROM feed_inventory GROUP BY agency_id
UNION ALL
SELECT 'system', agency_id, system_id,
       coalesce(nullif(first(system_name ORDER BY list_position), ''), system_id),
       count(DISTINCT feed_type),
       min(CAST(date_min AS DATE)), max(CAST(date_max AS DATE))
FROM feed_inventory WHERE system_id IS NOT NULL GROUP BY agency_id, system_id
