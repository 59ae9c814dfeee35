-- Daily volume, coverage and speed per vehicle-position feed (UTC day of fetch time).
SELECT feed_url,
       DATE '1970-01-01' + CAST(floor(feed_timestamp / 86400) AS INTEGER) AS date,
       count(*) AS total_records,
       count(DISTINCT vehicle_id) AS unique_vehicles,
       count(DISTINCT route_id) AS unique_routes,
       count(DISTINCT trip_id) AS unique_trips,
       epoch_ms(min(feed_timestamp) * 1000) AS first_update,
       epoch_ms(max(feed_timestamp) * 1000) AS last_update,
       avg(speed) FILTER (WHERE speed > 0 OR isnan(speed)) AS avg_speed_mps,
       count(*) FILTER (WHERE speed > 0 OR isnan(speed)) AS records_with_speed
FROM vehicle_positions
GROUP BY 1, 2
