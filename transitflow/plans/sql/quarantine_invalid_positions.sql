-- Unusable raw positions with the first reason that applies.
SELECT * FROM (
    SELECT *, CASE
        WHEN vehicle_id IS NULL THEN 'null_vehicle_id'
        WHEN "timestamp" IS NULL THEN 'null_timestamp'
        WHEN abs("timestamp" - feed_timestamp) > 86400 THEN 'bad_timestamp'
        WHEN latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90
             OR longitude NOT BETWEEN -180 AND 180 OR (latitude = 0 AND longitude = 0) THEN 'bad_position'
        WHEN isnan(speed) OR speed < 0 THEN 'bad_speed'
    END AS reason
    FROM vehicle_positions)
WHERE reason IS NOT NULL
