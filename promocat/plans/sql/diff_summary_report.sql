-- Per calendar day: change counts, totals and the guardrail status.
WITH dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT snapshot_date AS d FROM offer_snapshots)),
pairs AS (SELECT * FROM dates WHERE p IS NOT NULL),
c AS (SELECT pairs.d AS diff_date, s.* FROM offer_snapshots s JOIN pairs ON s.snapshot_date = pairs.d),
pr AS (SELECT pairs.d AS diff_date, s.* FROM offer_snapshots s JOIN pairs ON s.snapshot_date = pairs.p),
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
  FROM labeled WHERE diff_type IS NOT NULL),
totals AS (SELECT snapshot_date, count(DISTINCT offer_id) AS n FROM offer_snapshots GROUP BY snapshot_date),
days AS (SELECT CAST(unnest(generate_series((SELECT min(snapshot_date) FROM totals), (SELECT max(snapshot_date) FROM totals), INTERVAL 1 DAY)) AS DATE) AS day),
prevd AS (SELECT day, (SELECT max(snapshot_date) FROM totals WHERE snapshot_date < day) AS p FROM days),
counts AS (SELECT diff_date, count(*) FILTER (WHERE diff_type = 'added') AS a, count(*) FILTER (WHERE diff_type = 'removed') AS r,
                  count(*) FILTER (WHERE diff_type = 'changed') AS ch FROM diffs GROUP BY diff_date),
x AS (SELECT prevd.day, prevd.p, coalesce(t.n, 0) AS cur, tp.n AS prevn, counts.a, counts.r, counts.ch
      FROM prevd LEFT JOIN totals t ON t.snapshot_date = prevd.day LEFT JOIN totals tp ON tp.snapshot_date = prevd.p
      LEFT JOIN counts ON counts.diff_date = prevd.day),
y AS (SELECT *, CASE WHEN cur = 0 THEN 'empty_current' WHEN p IS NULL THEN 'no_previous_snapshot' ELSE 'ok' END AS status FROM x)
SELECT day AS diff_date, status, CASE WHEN status = 'ok' THEN p END AS prev_snapshot_date,
       CASE WHEN status = 'ok' THEN coalesce(a, 0) ELSE 0 END AS added,
       CASE WHEN status = 'ok' THEN coalesce(r, 0) ELSE 0 END AS removed,
       CASE WHEN status = 'ok' THEN coalesce(ch, 0) ELSE 0 END AS changed,
       cur AS current_total, CASE WHEN status = 'ok' THEN coalesce(prevn, 0) ELSE 0 END AS previous_total
FROM y
