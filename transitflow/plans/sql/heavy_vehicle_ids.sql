-- The 20 vehicle ids with most archived rows and their share of all rows.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, rows,
       rows / (SELECT count(*) FROM vehicle_positions) AS share
FROM (SELECT vehicle_id, count(*) AS rows FROM vehicle_positions WHERE vehicle_id IS NOT NULL GROUP BY 1)
ORDER BY rows DESC, vehicle_id LIMIT 20
