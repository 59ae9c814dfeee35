-- Occupancy status distribution per feed, route and UTC hour.
WITH c AS (
    SELECT feed_url, route_id, epoch_ms((feed_timestamp - feed_timestamp % 3600) * 1000) AS hour,
           occupancy_status, count(*) AS pings
    FROM vehicle_positions WHERE occupancy_status IS NOT NULL GROUP BY ALL)
SELECT *, pings / sum(pings) OVER (PARTITION BY feed_url, route_id, hour) AS share FROM c
