-- Gaps over five minutes between consecutive fetches of each vehicle-position feed.
WITH t AS (SELECT DISTINCT feed_url, feed_timestamp AS ts FROM vehicle_positions
           WHERE feed_url IS NOT NULL AND feed_timestamp IS NOT NULL),
o AS (SELECT *, lag(ts) OVER (PARTITION BY feed_url ORDER BY ts) AS p FROM t)
SELECT feed_url, epoch_ms(p * 1000) AS gap_start, epoch_ms(ts * 1000) AS gap_end, ts - p AS gap_seconds
FROM o WHERE ts - p > 300
