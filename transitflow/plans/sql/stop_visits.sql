-- First and last report of each vehicle and trip stopped at each stop.
SELECT base64url, vehicle_id, trip_id, start_date, stop_id, epoch_ms(f * 1000) AS first_seen,
       epoch_ms(l * 1000) AS last_seen, l - f AS dwell_s, pings
FROM (SELECT base64url, vehicle_id, trip_id, start_date, stop_id, min("timestamp") AS f, max("timestamp") AS l,
           count(DISTINCT "timestamp") AS pings
    FROM vehicle_positions
    WHERE current_status = 1 AND vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND start_date IS NOT NULL
      AND stop_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL)
