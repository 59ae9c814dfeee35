-- Status of every planned partition of a first download run.
WITH ag AS (
    SELECT agency_id, min(CAST(date_min AS DATE)) AS amin, max(CAST(date_max AS DATE)) AS amax
    FROM feed_inventory GROUP BY agency_id),
sy AS (
    SELECT agency_id, system_id, min(CAST(date_min AS DATE)) AS smin, max(CAST(date_max AS DATE)) AS smax
    FROM feed_inventory WHERE system_id IS NOT NULL GROUP BY agency_id, system_id),
cat AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY agency_id, system_id, feed_type ORDER BY list_position DESC) AS rn
        FROM feed_inventory) WHERE rn = 1),
r AS (
    SELECT q.request_id, q.agency_id, q.system_id AS rsys,
           TRY_CAST(q.start_date AS DATE) AS rs, TRY_CAST(q.end_date AS DATE) AS re,
           ag.amin, ag.amax, sy.smin, sy.smax,
           CASE WHEN ag.agency_id IS NULL THEN 'unknown_agency'
                WHEN q.system_id IS NOT NULL AND sy.system_id IS NULL THEN 'unknown_system'
                ELSE 'ok' END AS status
    FROM feed_requests q
    LEFT JOIN ag ON q.agency_id = ag.agency_id
    LEFT JOIN sy ON q.agency_id = sy.agency_id AND q.system_id = sy.system_id),
w AS (
    SELECT *,
           CASE WHEN status <> 'ok' THEN NULL WHEN rs IS NULL OR re IS NULL
                THEN (CASE WHEN rsys IS NOT NULL THEN smin ELSE amin END) ELSE rs END AS ws,
           CASE WHEN status <> 'ok' THEN NULL WHEN rs IS NULL OR re IS NULL
                THEN (CASE WHEN rsys IS NOT NULL THEN smax ELSE amax END) ELSE re END AS we
    FROM r),
sel AS (
    SELECT w.request_id, w.agency_id, cat.system_id, cat.feed_type, cat.url AS feed_url, cat.base64url AS feed_base64,
           w.ws AS start_date, w.we AS end_date,
           CASE WHEN w.status = 'ok' THEN w.ws < w.amin OR w.we > w.amax END AS out_of_range, w.status,
           cat.total_bytes, CAST(cat.date_min AS DATE) AS feed_min, CAST(cat.date_max AS DATE) AS feed_max
    FROM w LEFT JOIN cat
      ON w.status = 'ok' AND cat.agency_id = w.agency_id AND (w.rsys IS NULL OR cat.system_id = w.rsys)),
plan AS (
    SELECT request_id, feed_type, system_id, feed_base64 AS base64url, CAST(d AS DATE) AS date,
           feed_type || '/date=' || strftime(CAST(d AS DATE), '%Y-%m-%d') || '/base64url=' || feed_base64 || '/data.parquet' AS path
    FROM (SELECT *, unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS d
          FROM sel WHERE status = 'ok' AND start_date <= end_date)),
files AS (
    SELECT regexp_extract(path, '^(.*)/(vehicle_positions|trip_updates|service_alerts)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$', 2) AS feed_type,
           TRY_CAST(regexp_extract(path, '^(.*)/(vehicle_positions|trip_updates|service_alerts)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$', 3) AS DATE) AS date,
           regexp_extract(path, '^(.*)/(vehicle_positions|trip_updates|service_alerts)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$', 4) AS base64url,
           regexp_extract(path, '^(.*)/(vehicle_positions|trip_updates|service_alerts)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$', 5) AS file,
           length, modification_time
    FROM archive_files),
inv AS (
    SELECT feed_type, date, base64url, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
           bool_or(file LIKE '%.parquet') AS stored, max(modification_time) AS last_modified
    FROM files WHERE feed_type <> '' AND date IS NOT NULL GROUP BY ALL),
src AS (
    SELECT 'vehicle_positions' AS feed_type, date, base64url, count(*) AS n FROM vehicle_positions GROUP BY ALL
    UNION ALL SELECT 'trip_updates', date, base64url, count(*) FROM trip_updates GROUP BY ALL
    UNION ALL SELECT 'service_alerts', date, base64url, count(*) FROM service_alerts GROUP BY ALL),
st AS (
    SELECT p.feed_type, p.date, p.base64url,
           CASE WHEN inv.stored THEN 'skipped' WHEN src.n > 0 THEN 'loaded' ELSE 'failed' END AS status,
           CAST(CASE WHEN inv.stored THEN 0 WHEN src.n > 0 THEN src.n ELSE 0 END AS BIGINT) AS rows
    FROM (SELECT DISTINCT feed_type, date, base64url FROM plan) p
    LEFT JOIN inv ON inv.stored AND inv.feed_type = p.feed_type AND inv.date = p.date AND inv.base64url = p.base64url
    LEFT JOIN src ON src.feed_type = p.feed_type AND src.date = p.date AND src.base64url = p.base64url)
SELECT * FROM st
