-- Stored partition folders of the archive file listing.
WITH files AS (
    SELECT regexp_extract(path, '^(.*)/(vehicle_positions|trip_updates|service_alerts)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$', 2) AS feed_type,
           TRY_CAST(regexp_extract(path, '^(.*)/(vehicle_positions|trip_updates|service_alerts)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$', 3) AS DATE) AS date,
           regexp_extract(path, '^(.*)/(vehicle_positions|trip_updates|service_alerts)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$', 4) AS base64url,
           regexp_extract(path, '^(.*)/(vehicle_positions|trip_updates|service_alerts)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$', 5) AS file,
           length, modification_time
    FROM archive_files),
inv AS (
    SELECT feed_type, date, base64url, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
           bool_or(file LIKE '%.parquet') AS stored, max(modification_time) AS last_modified
    FROM files WHERE feed_type <> '' AND date IS NOT NULL GROUP BY ALL)
SELECT * FROM inv
