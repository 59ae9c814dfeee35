-- Violations of the TIDES vehicle_locations rules, computed from raw positions.
-- Placeholder columns (scheduled sequence, GPS quality, trip type, schedule
-- relationship) are always NULL and so never fail.
WITH loc AS (
    SELECT trip_id AS trip_id_performed, current_stop_sequence AS seq, latitude, longitude, bearing AS heading,
           speed, odometer, current_status,
           CAST(timezone('America/New_York', to_timestamp("timestamp") + INTERVAL 4 HOUR) AS DATE) AS service_date
    FROM vehicle_positions),
trips AS (
    SELECT min(seq) AS mn, max(seq) AS mx, count(DISTINCT seq) AS nd
    FROM loc WHERE trip_id_performed IS NOT NULL AND service_date IS NOT NULL
    GROUP BY trip_id_performed, service_date)
SELECT 'latitude_range' AS rule, count(*) FILTER (WHERE latitude NOT BETWEEN -90 AND 90) AS failures FROM loc
UNION ALL SELECT 'longitude_range', count(*) FILTER (WHERE longitude NOT BETWEEN -180 AND 180) FROM loc
UNION ALL SELECT 'heading_range', count(*) FILTER (WHERE heading NOT BETWEEN 0 AND 360) FROM loc
UNION ALL SELECT 'speed_nonnegative', count(*) FILTER (WHERE speed < 0 OR isnan(speed)) FROM loc
UNION ALL SELECT 'odometer_nonnegative', count(*) FILTER (WHERE odometer < 0) FROM loc
UNION ALL SELECT 'scheduled_stop_sequence_nonnegative', 0
UNION ALL SELECT 'current_status_values',
    count(*) FILTER (WHERE CAST(current_status AS VARCHAR) NOT IN ('Incoming at', 'Stopped at', 'In transit to')) FROM loc
UNION ALL SELECT 'gps_quality_values', 0
UNION ALL SELECT 'trip_type_values', 0
UNION ALL SELECT 'schedule_relationship_values', 0
UNION ALL SELECT 'stop_sequence_start', count(*) FILTER (WHERE mn <> 1) FROM trips
UNION ALL SELECT 'stop_sequence_gaps', count(*) FILTER (WHERE mx - mn + 1 <> nd) FROM trips
UNION ALL SELECT 'scheduled_sequence_increasing', 0
