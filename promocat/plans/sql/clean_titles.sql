-- Cleaned venue name of every distinct title: prefix, discount suffix, venue-type word removed once each.
WITH t AS (SELECT DISTINCT title FROM feed_records WHERE title IS NOT NULL),
s AS (
  SELECT title,
         regexp_replace(regexp_replace(regexp_replace(title,
           '(?i:^Disfruta de tu beneficio en )', ''),
           '(?i:\s*-\s*Descuento[\s\S]*| - [0-9]+% dcto)', ''),
           '(?i:^(?:Restaurante|Restaurant|Pasteleria|Heladeria)\s+|\s+(?:Restaurante|Restaurant|Pasteleria|Heladeria)\z)', '') AS stripped
  FROM t)
SELECT title, CASE WHEN stripped = '' THEN title ELSE stripped END AS name FROM s
