-- Trips in vehicle positions versus trip updates per agency, system and service day.
WITH owners AS (SELECT DISTINCT base64url, agency_id, system_id FROM feed_inventory),
p AS (SELECT DISTINCT o.agency_id, o.system_id, v.start_date, v.trip_id
      FROM vehicle_positions v JOIN owners o USING (base64url)
      WHERE v.trip_id IS NOT NULL AND v.start_date IS NOT NULL),
u AS (SELECT DISTINCT o.agency_id, o.system_id, t.start_date, t.trip_id
      FROM trip_updates t JOIN owners o USING (base64url)
      WHERE t.trip_id IS NOT NULL AND t.start_date IS NOT NULL),
a AS (SELECT *, 1 AS ip, 0 AS iu FROM p UNION ALL SELECT *, 0, 1 FROM u),
t AS (SELECT agency_id, system_id, start_date, trip_id, max(ip) AS ip, max(iu) AS iu FROM a GROUP BY ALL)
SELECT agency_id, system_id, start_date,
       CAST(sum(ip) AS BIGINT) AS in_positions, CAST(sum(iu) AS BIGINT) AS in_updates,
       CAST(sum(ip * iu) AS BIGINT) AS in_both
FROM t GROUP BY ALL
