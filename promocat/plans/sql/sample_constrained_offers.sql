-- First five andino records in record order that have a cap or an expiry.
WITH r AS (SELECT DISTINCT record_id, dt, run_id, record_pos, title, discount_cap, expiration_date
           FROM feed_records WHERE source = 'andino')
SELECT record_id, title, discount_cap, expiration_date FROM r
WHERE (discount_cap IS NOT NULL AND discount_cap <> '') OR (expiration_date IS NOT NULL AND expiration_date <> '')
ORDER BY dt, run_id, record_pos, record_id
LIMIT 5
