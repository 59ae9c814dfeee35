-- Trips, stops served and punctuality per agency, system, route and start date.
WITH visits AS (
    WITH owners AS (SELECT DISTINCT agency_id, system_id, base64url FROM feed_inventory),
    planned AS (
      SELECT agency_id, system_id, trip_id, start_date, stop_sequence AS seq, stop_id, feed_timestamp, stop_schedule_relationship AS code,
        CASE WHEN arrival_time <> 0 THEN arrival_time - arrival_delay END AS due
      FROM trip_updates JOIN owners USING (base64url)
      WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL),
    dues AS (
      SELECT DISTINCT ON (agency_id, system_id, trip_id, start_date, seq, stop_id) * FROM planned WHERE due IS NOT NULL
      ORDER BY feed_timestamp DESC NULLS LAST, due),
    stops AS (
      SELECT agency_id, system_id, trip_id, start_date, seq, stop_id, true AS planned, bool_or(coalesce(code = 1, false)) AS skipped, NULL::BIGINT AS due, NULL::BIGINT AS reached, NULL::BIGINT AS gone
      FROM planned GROUP BY ALL
      UNION ALL SELECT agency_id, system_id, trip_id, start_date, seq, stop_id, NULL, NULL, due, NULL, NULL FROM dues
      UNION ALL
      SELECT agency_id, system_id, trip_id, start_date, current_stop_sequence, stop_id, NULL, NULL, NULL, min(timestamp), max(timestamp)
      FROM vehicle_positions JOIN owners USING (base64url)
      WHERE current_status = 1 AND timestamp - feed_timestamp <= 86400 AND trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL AND stop_id IS NOT NULL
      GROUP BY ALL),
    merged AS (
      SELECT agency_id, system_id, trip_id, start_date, seq, stop_id, bool_or(planned) AS planned, bool_or(skipped) AS skipped, max(due) AS due, min(reached) AS reached, max(gone) AS gone
      FROM stops GROUP BY agency_id, system_id, trip_id, start_date, seq, stop_id)
    SELECT agency_id, system_id, trip_id AS trip_id_performed, start_date, seq AS scheduled_stop_sequence, stop_id,
      CASE WHEN reached IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY agency_id, system_id, trip_id, start_date ORDER BY reached NULLS LAST, seq, stop_id) AS INTEGER) END AS trip_stop_sequence,
      make_timestamp(due * 1000000) AS schedule_arrival_time, make_timestamp(reached * 1000000) AS actual_arrival_time, make_timestamp(gone * 1000000) AS actual_departure_time,
      CASE WHEN planned IS NULL THEN NULL WHEN reached IS NOT NULL THEN 'Scheduled' WHEN skipped THEN 'Skipped' ELSE 'Missing' END AS schedule_relationship
    FROM merged
),
owned AS (SELECT DISTINCT agency_id, system_id, base64url FROM feed_inventory),
routes AS (
    SELECT agency_id, system_id, trip_id, start_date, min(route_id) AS route_id
    FROM (SELECT base64url, trip_id, start_date, route_id FROM trip_updates
          UNION ALL SELECT base64url, trip_id, start_date, route_id FROM vehicle_positions)
    JOIN owned USING (base64url) WHERE trip_id IS NOT NULL GROUP BY ALL),
routed AS (
    SELECT v.*, r.route_id FROM visits v LEFT JOIN routes r
    ON v.agency_id = r.agency_id AND v.system_id IS NOT DISTINCT FROM r.system_id
    AND v.trip_id_performed = r.trip_id AND v.start_date IS NOT DISTINCT FROM r.start_date),
canceled AS (
    SELECT DISTINCT agency_id, system_id, trip_id, start_date FROM trip_updates JOIN owned USING (base64url)
    WHERE schedule_relationship = 3),
late AS (
    SELECT r.*, c.trip_id AS canceled,
           epoch(actual_arrival_time)::BIGINT - epoch(schedule_arrival_time)::BIGINT AS s,
           (r.agency_id, coalesce(r.system_id, ''), r.system_id IS NULL, trip_id_performed, coalesce(r.start_date, ''), r.start_date IS NULL)::VARCHAR AS trip
    FROM routed r LEFT JOIN canceled c
    ON r.agency_id = c.agency_id AND r.system_id IS NOT DISTINCT FROM c.system_id
    AND r.trip_id_performed = c.trip_id AND r.start_date IS NOT DISTINCT FROM c.start_date)
SELECT agency_id, system_id, route_id, start_date,
       count(DISTINCT trip) FILTER (WHERE schedule_relationship IS NOT NULL) AS trips_planned,
       count(DISTINCT trip) FILTER (WHERE actual_arrival_time IS NOT NULL) AS trips_run,
       count(DISTINCT trip) FILTER (WHERE canceled IS NOT NULL) AS trips_canceled,
       count(*) FILTER (WHERE schedule_relationship IS NOT NULL) AS stops_planned,
       count(*) FILTER (WHERE schedule_relationship IS NOT NULL AND actual_arrival_time IS NOT NULL) AS stops_served,
       count(*) FILTER (WHERE s < -60) AS early_stops,
       count(*) FILTER (WHERE s BETWEEN -60 AND 300) AS on_time_stops,
       count(*) FILTER (WHERE s > 300) AS late_stops,
       avg(s) AS avg_deviation_s
FROM late GROUP BY ALL
