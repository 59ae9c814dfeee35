-- Delay statistics over each stop's final prediction per feed, route and service day.
WITH k AS (SELECT * FROM trip_updates WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL),
m AS (SELECT base64url, trip_id, start_date, stop_sequence, max(feed_timestamp) AS mt FROM k GROUP BY ALL),
f AS (SELECT DISTINCT k.* FROM k JOIN m
      ON k.base64url = m.base64url AND k.trip_id = m.trip_id AND k.start_date IS NOT DISTINCT FROM m.start_date
     AND k.stop_sequence = m.stop_sequence AND k.feed_timestamp = m.mt)
SELECT base64url, route_id, start_date, count(arrival_delay) AS stops, avg(arrival_delay) AS avg_arrival_delay_s,
       max(arrival_delay) AS max_arrival_delay_s,
       count(*) FILTER (WHERE arrival_delay > 300) AS late_stops, count(*) FILTER (WHERE arrival_delay < -60) AS early_stops
FROM f GROUP BY ALL
