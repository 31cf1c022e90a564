-- Whole-percent discount: numeric field, first digit run of the text, N% of the description for 'Ver detalle'.
WITH r AS (SELECT DISTINCT record_id, discount_number, discount_text, description FROM feed_records)
SELECT record_id,
       coalesce(
         CASE WHEN regexp_full_match(trim(discount_number), '[0-9]+') THEN try_cast(trim(discount_number) AS INTEGER) END,
         try_cast(nullif(regexp_extract(discount_text, '[0-9]+'), '') AS INTEGER),
         CASE WHEN discount_text = 'Ver detalle'
              THEN try_cast(nullif(regexp_extract(description, '([0-9]+)\s*%', 1), '') AS INTEGER) END
       ) AS discount_pct
FROM r
