-- Per source: records with a cap, an expiry, the keyword 'tope', an expiry in March 2026.
WITH r AS (SELECT DISTINCT record_id, source, discount_cap, expiration_date, conditions FROM feed_records)
SELECT source, count(*) AS records,
       count(*) FILTER (WHERE discount_cap IS NOT NULL AND discount_cap <> '') AS with_cap,
       count(*) FILTER (WHERE expiration_date IS NOT NULL AND expiration_date <> '') AS with_expiry,
       count(*) FILTER (WHERE contains(lower(conditions), 'tope')) AS with_keyword,
       count(*) FILTER (WHERE starts_with(expiration_date, '2026-03')) AS expiry_in_month
FROM r GROUP BY source
