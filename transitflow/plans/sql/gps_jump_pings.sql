-- Points implying more than 50 m/s from the vehicle's previous point.
WITH o AS (
    SELECT *, lag(ts) OVER w AS pts_, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM (SELECT DISTINCT base64url, vehicle_id, "timestamp" AS ts, latitude, longitude
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT (latitude = 0 AND longitude = 0)) WINDOW w AS (PARTITION BY base64url, vehicle_id ORDER BY ts, latitude, longitude)),
d AS (SELECT *, 2 * 6371008.8 * asin(least(1, sqrt(pow(sin((radians(CAST(latitude AS DOUBLE)) - radians(CAST(plat AS DOUBLE))) / 2), 2) + cos(radians(CAST(plat AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE))) * pow(sin((radians(CAST(longitude AS DOUBLE)) - radians(CAST(plon AS DOUBLE))) / 2), 2)))) AS distance_m FROM o WHERE pts_ IS NOT NULL AND ts > pts_)
SELECT base64url, vehicle_id, epoch_ms(ts * 1000) AS "timestamp", latitude, longitude,
       epoch_ms(pts_ * 1000) AS prev_timestamp, distance_m, distance_m / (ts - pts_) AS implied_speed_mps
FROM d WHERE distance_m / (ts - pts_) > 50
