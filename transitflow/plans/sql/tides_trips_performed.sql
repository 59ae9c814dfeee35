-- Observed trips per feed, trip, start date and vehicle.
WITH r AS (
    SELECT base64url, CAST(timezone('America/New_York', to_timestamp("timestamp") + INTERVAL 4 HOUR) AS DATE) AS service_day,
           start_date, trip_id AS trip_id_performed, vehicle_id, "timestamp" AS ts, route_id, direction_id, stop_id
    FROM vehicle_positions
    WHERE trip_id IS NOT NULL AND vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT min(service_day) AS service_date, base64url, trip_id_performed, vehicle_id,
       min(struct_pack(ts := ts, rn := route_id IS NULL, route_id := route_id, dn := direction_id IS NULL, direction_id := direction_id)).route_id AS route_id,
       min(struct_pack(ts := ts, rn := route_id IS NULL, route_id := route_id, dn := direction_id IS NULL, direction_id := direction_id)).direction_id AS direction_id,
       (min(struct_pack(ts := ts, stop_id := stop_id)) FILTER (WHERE stop_id IS NOT NULL)).stop_id AS trip_start_stop_id,
       (max(struct_pack(ts := ts, stop_id := stop_id)) FILTER (WHERE stop_id IS NOT NULL)).stop_id AS trip_end_stop_id,
       epoch_ms(min(ts) * 1000) AS actual_trip_start, epoch_ms(max(ts) * 1000) AS actual_trip_end,
       max(ts) - min(ts) AS duration_s, count(DISTINCT ts) AS pings
FROM r GROUP BY base64url, coalesce(start_date, strftime(service_day, '%Y%m%d')), trip_id_performed, vehicle_id
