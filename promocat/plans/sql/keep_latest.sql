-- Newest record per (source, title, discount text, location, recurrence, card).
WITH r AS (SELECT DISTINCT record_id, source, title, discount_text, location, recurrence, card_type, scraped_at
           FROM feed_records)
SELECT record_id, source, title, discount_text, location, recurrence, card_type, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source, title, discount_text, location, recurrence, card_type
                               ORDER BY scraped_at DESC, record_id DESC) AS rn FROM r)
WHERE rn = 1
