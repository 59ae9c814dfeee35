-- Key repeats and exact copies per vehicle-position feed and UTC day.
WITH g AS (
    SELECT feed_url, DATE '1970-01-01' + CAST(floor(feed_timestamp / 86400) AS INTEGER) AS date,
           count(*) AS rows,
           count(DISTINCT ("timestamp", vehicle_id)) AS distinct_keys,
           count(DISTINCT vehicle_positions) AS distinct_rows
    FROM vehicle_positions GROUP BY 1, 2)
SELECT feed_url, date, rows, distinct_keys, rows - distinct_rows AS exact_repeats,
       1 - distinct_keys / rows AS dup_share
FROM g
