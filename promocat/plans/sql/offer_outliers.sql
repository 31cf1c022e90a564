-- One alert per broken rule in the current offers.
WITH cur AS (SELECT * FROM offer_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM offer_snapshots))
SELECT offer_id, 'high_discount' AS alert, discount_pct FROM cur WHERE discount_pct > 50 AND discount_pct <= 100
UNION ALL SELECT offer_id, 'unknown_place', CAST(NULL AS INTEGER) FROM cur WHERE location_id = 'n/a'
UNION ALL SELECT offer_id, 'missing_venue', CAST(NULL AS INTEGER) FROM cur WHERE restaurant_id IS NULL OR restaurant_id = ''
