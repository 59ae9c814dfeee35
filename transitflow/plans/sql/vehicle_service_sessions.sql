-- Sessions of continuous reporting per vehicle, split by silences over 30 minutes.
WITH t AS (SELECT DISTINCT base64url, vehicle_id, "timestamp" AS ts FROM vehicle_positions
           WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY base64url, vehicle_id ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY base64url, vehicle_id ORDER BY ts) AS sid FROM o)
SELECT base64url, vehicle_id, epoch_ms(min(ts) * 1000) AS session_start, epoch_ms(max(ts) * 1000) AS session_end,
       count(*) AS pings, max(ts) - min(ts) AS duration_s
FROM s GROUP BY base64url, vehicle_id, sid
