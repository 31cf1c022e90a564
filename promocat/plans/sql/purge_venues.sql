-- Snapshot offers whose venue key is not that of a blocklisted feed title.
WITH t AS (SELECT DISTINCT title FROM feed_records WHERE title IS NOT NULL),
blocked AS (
  SELECT DISTINCT md5(upper(regexp_replace(strip_accents(regexp_replace(regexp_replace(regexp_replace(title,
           '(?i:^Disfruta de tu beneficio en )', ''),
           '(?i:\s*-\s*Descuento[\s\S]*| - [0-9]+% dcto)', ''),
           '(?i:^(?:Restaurante|Restaurant|Pasteleria|Heladeria)\s+|\s+(?:Restaurante|Restaurant|Pasteleria|Heladeria)\z)', '')),
           '[^A-Za-z0-9]', '', 'g'))) AS restaurant_id
  FROM t WHERE EXISTS (SELECT 1 FROM vocab_terms v WHERE v.vocab = 'blocklist' AND contains(lower(t.title), lower(v.term))))
SELECT snapshot_date, offer_id, restaurant_id FROM offer_snapshots
WHERE restaurant_id IS NULL OR restaurant_id NOT IN (SELECT restaurant_id FROM blocked)
