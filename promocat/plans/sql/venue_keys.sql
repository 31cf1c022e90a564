-- Normalized venue name and its MD5 key for every distinct title.
WITH t AS (SELECT DISTINCT title FROM feed_records WHERE title IS NOT NULL),
s AS (
  SELECT title,
         upper(regexp_replace(strip_accents(regexp_replace(regexp_replace(regexp_replace(title,
           '(?i:^Disfruta de tu beneficio en )', ''),
           '(?i:\s*-\s*Descuento[\s\S]*| - [0-9]+% dcto)', ''),
           '(?i:^(?:Restaurante|Restaurant|Pasteleria|Heladeria)\s+|\s+(?:Restaurante|Restaurant|Pasteleria|Heladeria)\z)', '')),
           '[^A-Za-z0-9]', '', 'g')) AS normalized_name
  FROM t)
SELECT title, normalized_name, md5(normalized_name) AS restaurant_id FROM s
