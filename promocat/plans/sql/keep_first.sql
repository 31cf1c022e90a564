-- First record of each listing within its run, by record position then id.
WITH r AS (SELECT DISTINCT record_id, source, dt, run_id, record_pos, title, discount_text, location FROM feed_records)
SELECT record_id, source, dt, run_id, title, discount_text, location FROM (
  SELECT *, row_number() OVER (PARTITION BY source, dt, run_id, title, discount_text, location
                               ORDER BY record_pos, record_id) AS rn FROM r)
WHERE rn = 1
