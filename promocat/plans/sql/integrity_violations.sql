-- Key and reference problems of the current offers.
WITH cur AS (SELECT * FROM offer_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM offer_snapshots))
SELECT DISTINCT offer_id, violation FROM (
  SELECT offer_id, 'missing_venue' AS violation FROM cur WHERE restaurant_id IS NULL OR restaurant_id = ''
  UNION ALL SELECT offer_id, 'orphan_bank' FROM cur WHERE bank_id NOT IN (SELECT bank_id FROM banks)
  UNION ALL SELECT offer_id, 'orphan_place' FROM cur WHERE location_id NOT IN (SELECT location_id FROM places)
  UNION ALL SELECT offer_id, 'orphan_card' FROM cur WHERE card_type_id IS NOT NULL AND card_type_id NOT IN (SELECT card_type_id FROM card_types)
  UNION ALL SELECT o.offer_id, 'orphan_card_bank' FROM cur o JOIN card_types c ON c.card_type_id = o.card_type_id WHERE c.bank_id IS DISTINCT FROM o.bank_id)
