-- One current offer per bank, discount, day label, venue and place: the smallest id.
WITH cur AS (SELECT * FROM offer_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM offer_snapshots))
SELECT offer_id, bank_id, discount_pct, valid_days, restaurant_id, location_id FROM (
  SELECT *, row_number() OVER (PARTITION BY bank_id, discount_pct, valid_days, restaurant_id, location_id ORDER BY offer_id) AS rn FROM cur)
WHERE rn = 1
