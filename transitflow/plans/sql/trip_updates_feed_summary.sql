-- Daily volume, snapshots, coverage and mean delay per trip-update feed.
SELECT feed_url, DATE '1970-01-01' + CAST(floor(feed_timestamp / 86400) AS INTEGER) AS date,
       count(*) AS total_records, count(DISTINCT feed_timestamp) AS snapshots,
       count(DISTINCT trip_id) AS unique_trips, count(DISTINCT stop_id) AS unique_stops,
       avg(arrival_delay) AS avg_arrival_delay_s,
       epoch_ms(min(feed_timestamp) * 1000) AS first_update, epoch_ms(max(feed_timestamp) * 1000) AS last_update
FROM trip_updates GROUP BY 1, 2
