-- Added and removed offers of 2026-03-15 with venue and bank names.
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
  FROM categorized c),
pdate AS (SELECT max(snapshot_date) AS p FROM offer_snapshots WHERE snapshot_date < DATE '2026-03-15'),
c AS (SELECT DATE '2026-03-15' AS diff_date, * FROM offer_snapshots WHERE snapshot_date = DATE '2026-03-15'),
pr AS (SELECT DATE '2026-03-15' AS diff_date, * FROM offer_snapshots WHERE snapshot_date = (SELECT p FROM pdate)),
j AS (
  SELECT coalesce(c.diff_date, pr.diff_date) AS diff_date, coalesce(c.offer_id, pr.offer_id) AS offer_id,
         c.offer_id IS NOT NULL AS in_c, pr.offer_id IS NOT NULL AS in_p,
         c.restaurant_id AS c_restaurant_id, c.bank_id AS c_bank_id, c.card_type_id AS c_card_type_id,
         c.location_id AS c_location_id, c.valid_days AS c_valid_days, c.discount_pct AS c_discount_pct,
         c.discount_cap AS c_discount_cap,
         pr.restaurant_id AS p_restaurant_id, pr.bank_id AS p_bank_id, pr.card_type_id AS p_card_type_id,
         pr.location_id AS p_location_id, pr.valid_days AS p_valid_days, pr.discount_pct AS p_discount_pct,
         pr.discount_cap AS p_discount_cap
  FROM c FULL OUTER JOIN pr ON c.diff_date = pr.diff_date AND c.offer_id = pr.offer_id),
labeled AS (
  SELECT *, CASE WHEN in_c AND NOT in_p THEN 'added' WHEN in_p AND NOT in_c THEN 'removed'
                 WHEN c_discount_pct IS DISTINCT FROM p_discount_pct OR c_valid_days IS DISTINCT FROM p_valid_days
                      OR c_discount_cap IS DISTINCT FROM p_discount_cap THEN 'changed' END AS diff_type
  FROM j),
diffs AS (
  SELECT diff_date, diff_type, offer_id,
         CASE WHEN diff_type = 'removed' THEN p_restaurant_id ELSE c_restaurant_id END AS restaurant_id,
         CASE WHEN diff_type = 'removed' THEN p_bank_id ELSE c_bank_id END AS bank_id,
         CASE WHEN diff_type = 'removed' THEN p_card_type_id ELSE c_card_type_id END AS card_type_id,
         CASE WHEN diff_type = 'removed' THEN p_location_id ELSE c_location_id END AS location_id,
         CASE WHEN diff_type = 'removed' THEN p_valid_days ELSE c_valid_days END AS valid_days,
         CASE WHEN diff_type = 'removed' THEN p_discount_pct ELSE c_discount_pct END AS discount_pct,
         CASE WHEN diff_type = 'removed' THEN p_discount_cap ELSE c_discount_cap END AS discount_cap,
         CASE WHEN diff_type = 'changed' THEN p_discount_pct END AS prev_discount_pct,
         CASE WHEN diff_type = 'changed' THEN p_valid_days END AS prev_valid_days,
         CASE WHEN diff_type = 'changed' THEN p_discount_cap END AS prev_discount_cap
  FROM labeled WHERE diff_type IS NOT NULL)
SELECT d.diff_type, d.offer_id, b.bank_name, coalesce(v.name, d.restaurant_id) AS venue, d.discount_pct,
       d.valid_days, d.location_id
FROM diffs d LEFT JOIN venues v ON v.restaurant_id = d.restaurant_id LEFT JOIN banks b ON b.bank_id = d.bank_id
WHERE d.diff_type IN ('added', 'removed')
ORDER BY b.bank_name NULLS LAST, d.discount_pct DESC NULLS LAST, d.offer_id
