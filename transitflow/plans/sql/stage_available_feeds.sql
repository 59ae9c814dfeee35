-- The inventory with inclusive day counts and exact average bytes per day.
SELECT url AS feed_url, base64url AS feed_base64, agency_id, agency_name, system_id, system_name, feed_type,
       CAST(date_min AS DATE) AS date_min, CAST(date_max AS DATE) AS date_max,
       total_records, total_bytes,
       CAST(date_diff('day', CAST(date_min AS DATE), CAST(date_max AS DATE)) + 1 AS BIGINT) AS days_available,
       total_bytes / NULLIF(date_diff('day', CAST(date_min AS DATE), CAST(date_max AS DATE)) + 1, 0) AS avg_bytes_per_day
FROM feed_inventory
