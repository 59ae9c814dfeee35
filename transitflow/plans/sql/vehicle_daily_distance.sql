-- Haversine distance along each vehicle's distinct points per service day.
WITH pts AS (
    SELECT DISTINCT base64url, vehicle_id,
           CAST(timezone('America/New_York', to_timestamp(ts) + INTERVAL 4 HOUR) AS DATE) AS service_date,
           ts, latitude, longitude
    FROM (SELECT DISTINCT base64url, vehicle_id, "timestamp" AS ts, latitude, longitude
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT (latitude = 0 AND longitude = 0))),
o AS (
    SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM pts WINDOW w AS (PARTITION BY base64url, vehicle_id, service_date ORDER BY ts, latitude, longitude))
SELECT base64url, vehicle_id, service_date, count(*) AS points,
       coalesce(sum(CASE WHEN plat IS NOT NULL THEN 2 * 6371008.8 * asin(least(1, sqrt(pow(sin((radians(CAST(latitude AS DOUBLE)) - radians(CAST(plat AS DOUBLE))) / 2), 2) + cos(radians(CAST(plat AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE))) * pow(sin((radians(CAST(longitude AS DOUBLE)) - radians(CAST(plon AS DOUBLE))) / 2), 2)))) END), 0.0) AS distance_m
FROM o GROUP BY ALL
