-- In service on a trip; else by the trips before and after in the session, and by how far the vehicle moved.
WITH known AS (
    SELECT * FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND timestamp - feed_timestamp <= 86400),
pings AS (
    SELECT base64url, vehicle_id, timestamp, bool_or(trip_id IS NOT NULL) AS on_trip FROM known GROUP BY ALL),
opened AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER v > 1800, true) AS opens, coalesce(on_trip <> lag(on_trip) OVER v, true) AS turns
    FROM pings WINDOW v AS (PARTITION BY base64url, vehicle_id ORDER BY timestamp)),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER v AS session, count(*) FILTER (WHERE opens OR turns) OVER v AS run
    FROM opened WINDOW v AS (PARTITION BY base64url, vehicle_id ORDER BY timestamp)),
trips AS (
    SELECT base64url, vehicle_id, session, min(timestamp) AS first_trip, max(timestamp) AS last_trip
    FROM numbered WHERE on_trip GROUP BY ALL),
spots AS (
    SELECT DISTINCT base64url, vehicle_id, run, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM known JOIN numbered USING (base64url, vehicle_id, timestamp)
    WHERE NOT on_trip AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
moved AS (
    SELECT DISTINCT base64url, vehicle_id, run FROM spots a JOIN spots b USING (base64url, vehicle_id, run)
    WHERE 2 * 6371008.8 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) > 200)
SELECT base64url, vehicle_id, timestamp,
       CASE WHEN on_trip THEN 'In service' WHEN first_trip IS NULL THEN 'Other not in service'
            WHEN timestamp < first_trip THEN 'Pullout' WHEN timestamp > last_trip THEN 'Pullin'
            WHEN m.run IS NULL THEN 'Layover' ELSE 'Deadhead' END AS trip_type
FROM numbered LEFT JOIN trips USING (base64url, vehicle_id, session) LEFT JOIN moved m USING (base64url, vehicle_id, run)
