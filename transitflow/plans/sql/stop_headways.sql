-- Visits and headways between consecutive visits per stop and UTC day.
WITH v AS (SELECT base64url, stop_id, f, DATE '1970-01-01' + CAST(floor(f / 86400) AS INTEGER) AS date FROM (SELECT base64url, vehicle_id, trip_id, start_date, stop_id, min("timestamp") AS f, max("timestamp") AS l,
           count(DISTINCT "timestamp") AS pings
    FROM vehicle_positions
    WHERE current_status = 1 AND vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND start_date IS NOT NULL
      AND stop_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL)),
o AS (SELECT *, f - lag(f) OVER (PARTITION BY base64url, stop_id, date ORDER BY f) AS gap FROM v)
SELECT base64url, stop_id, date, count(*) AS visits,
       CASE WHEN count(*) > 1 THEN avg(gap) END AS avg_headway_s, max(gap) AS max_headway_s
FROM o GROUP BY ALL
