-- Estimated bytes per selected feed and per request.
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
      ON w.status = 'ok' AND cat.agency_id = w.agency_id AND (w.rsys IS NULL OR cat.system_id = w.rsys))
SELECT request_id, system_id, feed_type, feed_base64, start_date, end_date,
       CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS num_days,
       CAST(total_bytes // greatest(date_diff('day', feed_min, feed_max) + 1, 1) AS BIGINT) AS bytes_per_day,
       CAST(total_bytes // greatest(date_diff('day', feed_min, feed_max) + 1, 1) AS BIGINT) * (date_diff('day', start_date, end_date) + 1) AS estimated_bytes,
       CAST(sum(CAST(total_bytes // greatest(date_diff('day', feed_min, feed_max) + 1, 1) AS BIGINT) * (date_diff('day', start_date, end_date) + 1)) OVER (PARTITION BY request_id) AS BIGINT) AS request_total_bytes
FROM sel WHERE status = 'ok'
