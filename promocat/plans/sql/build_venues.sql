-- Venue dimension: first record's name, category and cuisine; chain if any title is.
WITH recs AS (
  SELECT DISTINCT record_id, source, dt, run_id, record_pos, title, category FROM feed_records WHERE title IS NOT NULL),
kept AS (
  SELECT * FROM recs r WHERE NOT EXISTS (SELECT 1 FROM vocab_terms v WHERE v.vocab = 'blocklist'
                                         AND contains(lower(r.title), lower(v.term)))),
stripped AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(title,
           '(?i:^Disfruta de tu beneficio en )', ''),
           '(?i:\s*-\s*Descuento[\s\S]*| - [0-9]+% dcto)', ''),
           '(?i:^(?:Restaurante|Restaurant|Pasteleria|Heladeria)\s+|\s+(?:Restaurante|Restaurant|Pasteleria|Heladeria)\z)', '') AS st
  FROM kept),
vr AS (
  SELECT *, md5(nn) AS restaurant_id FROM (
    SELECT *, upper(regexp_replace(strip_accents(st), '[^A-Za-z0-9]', '', 'g')) AS nn FROM stripped)
  WHERE nn <> ''),
first_rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id
                                              ORDER BY source, dt, run_id, record_pos, record_id) AS rn FROM vr)
  WHERE rn = 1),
chain_ids AS (
  SELECT DISTINCT restaurant_id FROM vr
  WHERE EXISTS (SELECT 1 FROM vocab_terms v WHERE v.vocab = 'chain'
                AND contains(upper(strip_accents(vr.title)), upper(strip_accents(v.term))))
    AND NOT EXISTS (SELECT 1 FROM vocab_terms v WHERE v.vocab = 'chain_exception'
                AND contains(lower(vr.title), lower(v.term)))),
hits AS (
  SELECT f.restaurant_id,
         bool_or(v.vocab = 'forced_restaurant') AS forced, bool_or(v.vocab = 'online') AS online,
         bool_or(v.vocab = 'snack') AS snack
  FROM first_rec f JOIN vocab_terms v ON v.vocab IN ('forced_restaurant', 'online', 'snack')
   AND contains(upper(strip_accents(f.title)), upper(strip_accents(v.term)))
  GROUP BY f.restaurant_id),
categorized AS (
  SELECT f.*, CASE WHEN h.forced THEN 'Restaurante' WHEN h.online THEN 'Online' WHEN h.snack THEN 'Antojo'
                   WHEN f.category IS NOT NULL THEN f.category ELSE 'Restaurante' END AS venue_category
  FROM first_rec f LEFT JOIN hits h USING (restaurant_id)),
venues AS (
  SELECT c.restaurant_id, c.nn AS normalized_name, CASE WHEN c.st = '' THEN c.title ELSE c.st END AS name,
         c.venue_category AS category,
         CASE WHEN c.venue_category = 'Antojo' THEN (
           SELECT v.label FROM vocab_terms v WHERE v.vocab = 'cuisine'
             AND contains(translate(c.title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          translate(v.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
             ORDER BY v.position LIMIT 1) END AS cuisine_type,
         c.restaurant_id IN (SELECT restaurant_id FROM chain_ids) AS is_chain
  FROM categorized c)
SELECT * FROM venues
