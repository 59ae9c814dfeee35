-- Feed URLs listed per slot, numbered by first appearance, current one marked.
WITH u AS (
    SELECT agency_id, system_id, feed_type, url,
           min(list_position) AS first_position, max(list_position) AS last_position, count(*) AS entries
    FROM feed_inventory GROUP BY ALL)
SELECT agency_id, system_id, feed_type, url,
       CAST(row_number() OVER (PARTITION BY agency_id, system_id, feed_type ORDER BY first_position, url) AS INTEGER) AS version,
       first_position, last_position, entries,
       last_position = max(last_position) OVER (PARTITION BY agency_id, system_id, feed_type) AS is_current
FROM u
