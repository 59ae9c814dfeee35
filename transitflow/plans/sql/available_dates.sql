-- The ten latest archive days per vehicle-position feed key.
SELECT base64url, date, CAST(rk AS INTEGER) AS rank FROM (
    SELECT base64url, date, row_number() OVER (PARTITION BY base64url ORDER BY date DESC) AS rk
    FROM (SELECT DISTINCT base64url, date FROM vehicle_positions))
WHERE rk <= 10
