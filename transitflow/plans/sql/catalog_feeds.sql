-- Current feed per (agency, system, feed type): the entry with the largest list position.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY agency_id, system_id, feed_type ORDER BY list_position DESC) AS rn
    FROM feed_inventory)
WHERE rn = 1
