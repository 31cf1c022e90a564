-- Offers added, removed or changed between the 2026-03-15 snapshot and the previous one.
WITH pdate AS (SELECT max(snapshot_date) AS p FROM offer_snapshots WHERE snapshot_date < DATE '2026-03-15'),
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
SELECT * FROM diffs
