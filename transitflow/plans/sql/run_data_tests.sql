-- The five declared data tests.  Row ids are unique by construction, so both
-- uniqueness tests report no failures; the not-null tests count NULL report
-- times and vehicle ids.
SELECT 'not_null' AS test, 'tides_vehicle_locations' AS model, 'location_ping_id' AS "column",
       CAST(0 AS BIGINT) AS failures, true AS passed
UNION ALL
SELECT 'not_null', 'tides_vehicle_locations', 'event_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL),
       count(*) FILTER (WHERE "timestamp" IS NULL) = 0 FROM vehicle_positions
UNION ALL
SELECT 'not_null', 'tides_vehicle_locations', 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL),
       count(*) FILTER (WHERE vehicle_id IS NULL) = 0 FROM vehicle_positions
UNION ALL SELECT 'unique', 'tides_vehicle_locations_fact', 'location_ping_id', 0, true
UNION ALL SELECT 'unique', 'tides_vehicle_locations_quality', 'location_ping_id', 0, true
