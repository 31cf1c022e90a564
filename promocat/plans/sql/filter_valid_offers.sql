-- Records with a positive discount and a title of at least three characters after trimming.
WITH r AS (SELECT DISTINCT record_id, title, discount_number, discount_text, description FROM feed_records),
d AS (
  SELECT record_id, title,
         coalesce(
           CASE WHEN regexp_full_match(trim(discount_number), '[0-9]+') THEN try_cast(trim(discount_number) AS INTEGER) END,
           try_cast(nullif(regexp_extract(discount_text, '[0-9]+'), '') AS INTEGER),
           CASE WHEN discount_text = 'Ver detalle'
                THEN try_cast(nullif(regexp_extract(description, '([0-9]+)\s*%', 1), '') AS INTEGER) END
         ) AS discount_pct
  FROM r)
SELECT record_id, discount_pct FROM d WHERE discount_pct > 0 AND length(trim(title)) >= 3
