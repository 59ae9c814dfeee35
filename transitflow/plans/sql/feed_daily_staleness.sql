-- Lag of vehicle report times behind fetch times per feed and UTC day.
SELECT feed_url, DATE '1970-01-01' + CAST(floor(feed_timestamp / 86400) AS INTEGER) AS date,
       count(*) AS pings, avg(feed_timestamp - "timestamp") AS avg_lag_s,
       max(feed_timestamp - "timestamp") AS max_lag_s,
       count(*) FILTER (WHERE feed_timestamp - "timestamp" > 120) AS stale_pings,
       count(*) FILTER (WHERE feed_timestamp - "timestamp" < 0) AS future_pings
FROM vehicle_positions
WHERE feed_timestamp IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
