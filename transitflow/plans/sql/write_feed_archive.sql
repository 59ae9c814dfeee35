-- Rows per written (date, feed key) partition; a missing key comes from the feed URL.
SELECT date,
       coalesce(base64url, replace(replace(rtrim(to_base64(encode(feed_url)), '='), '+', '-'), '/', '_')) AS base64url,
       count(*) AS rows
FROM vehicle_positions GROUP BY 1, 2
