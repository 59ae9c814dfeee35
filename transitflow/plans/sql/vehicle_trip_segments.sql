-- Maximal runs of one trip (NULL counting as a value) per vehicle.
WITH t AS (SELECT DISTINCT base64url, vehicle_id, "timestamp" AS ts, trip_id FROM vehicle_positions
           WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL),
o AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR trip_id IS DISTINCT FROM lag(trip_id) OVER w THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY base64url, vehicle_id ORDER BY ts, trip_id NULLS FIRST)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY base64url, vehicle_id ORDER BY ts, trip_id NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT base64url, vehicle_id, epoch_ms(min(ts) * 1000) AS segment_start, any_value(trip_id) AS trip_id,
       epoch_ms(max(ts) * 1000) AS segment_end, count(*) AS pings
FROM s GROUP BY base64url, vehicle_id, sid
