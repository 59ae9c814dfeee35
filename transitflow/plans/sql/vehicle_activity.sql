-- Hourly activity per vehicle, label and route (UTC hour of fetch time).
SELECT vehicle_id, vehicle_label, route_id,
       epoch_ms((feed_timestamp - feed_timestamp % 3600) * 1000) AS hour,
       count(*) AS updates_per_hour,
       count(DISTINCT trip_id) AS trips_served,
       avg(speed) FILTER (WHERE speed > 0 OR isnan(speed)) AS avg_speed_mps,
       max(speed) AS max_speed_mps,
       min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon,
       epoch_ms(min(feed_timestamp) * 1000) AS first_update,
       epoch_ms(max(feed_timestamp) * 1000) AS last_update
FROM vehicle_positions
WHERE vehicle_id IS NOT NULL
GROUP BY 1, 2, 3, 4
