-- Row count of every model built from the archives and the inventory.
WITH keys AS (SELECT DISTINCT "timestamp", vehicle_id FROM vehicle_positions)
SELECT 'stage_vehicle_positions' AS model, 'view' AS kind, (SELECT count(*) FROM vehicle_positions) AS rows
UNION ALL SELECT 'stage_trip_updates', 'view', (SELECT count(*) FROM trip_updates)
UNION ALL SELECT 'stage_service_alerts', 'view', (SELECT count(*) FROM service_alerts)
UNION ALL SELECT 'stage_available_feeds', 'table', (SELECT count(*) FROM feed_inventory)
UNION ALL SELECT 'tides_vehicle_locations', 'view', (SELECT count(*) FROM vehicle_positions)
UNION ALL SELECT 'tides_vehicle_locations_quality', 'view', (SELECT count(*) FROM vehicle_positions)
UNION ALL SELECT 'tides_vehicle_locations_fact', 'view', (SELECT count(*) FROM keys)
UNION ALL SELECT 'feed_summary', 'view',
    (SELECT count(*) FROM (SELECT DISTINCT feed_url, floor(feed_timestamp / 86400) FROM vehicle_positions))
UNION ALL SELECT 'vehicle_activity', 'view',
    (SELECT count(*) FROM (SELECT DISTINCT vehicle_id, vehicle_label, route_id, feed_timestamp - feed_timestamp % 3600
                           FROM vehicle_positions WHERE vehicle_id IS NOT NULL))
