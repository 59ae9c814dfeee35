-- Current inventory feeds against the days and rows the archives hold.
WITH cat AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY agency_id, system_id, feed_type ORDER BY list_position DESC) AS rn
        FROM feed_inventory) WHERE rn = 1),
days AS (
    SELECT 'vehicle_positions' AS feed_type, base64url, date, count(*) AS n FROM vehicle_positions GROUP BY ALL
    UNION ALL SELECT 'trip_updates', base64url, date, count(*) FROM trip_updates GROUP BY ALL
    UNION ALL SELECT 'service_alerts', base64url, date, count(*) FROM service_alerts GROUP BY ALL)
SELECT c.agency_id, c.system_id, c.feed_type, c.base64url,
       CAST(date_diff('day', CAST(c.date_min AS DATE), CAST(c.date_max AS DATE)) + 1 AS BIGINT) AS listed_days,
       count(d.date) AS archived_days,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS archived_rows,
       CAST(greatest(date_diff('day', CAST(c.date_min AS DATE), CAST(c.date_max AS DATE)) + 1, 0)
            - count(d.date) FILTER (WHERE d.date BETWEEN CAST(c.date_min AS DATE) AND CAST(c.date_max AS DATE)) AS BIGINT) AS missing_days,
       count(d.date) - count(d.date) FILTER (WHERE d.date BETWEEN CAST(c.date_min AS DATE) AND CAST(c.date_max AS DATE)) AS extra_days,
       c.total_records AS listed_records
FROM cat c LEFT JOIN days d ON d.feed_type = c.feed_type AND d.base64url = c.base64url
GROUP BY c.agency_id, c.system_id, c.feed_type, c.base64url, c.date_min, c.date_max, c.total_records
