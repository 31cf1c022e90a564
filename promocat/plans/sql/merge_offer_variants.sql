-- norte's latest run: per-card listings merged, texts joined in record order.
WITH r AS (SELECT DISTINCT record_id, dt, run_id, record_pos, title, location, recurrence, discount_text,
                  discount_cap, conditions, description, expiration_date FROM feed_records WHERE source = 'norte'),
latest AS (SELECT dt, run_id FROM r ORDER BY dt DESC, run_id DESC LIMIT 1)
SELECT title, location, recurrence, discount_text, discount_cap, count(*) AS records,
       string_agg(conditions || ' ' || description, ' | ' ORDER BY record_pos, record_id) AS merged_text,
       max(expiration_date) AS max_expiration
FROM r JOIN latest USING (dt, run_id)
GROUP BY title, location, recurrence, discount_text, discount_cap
