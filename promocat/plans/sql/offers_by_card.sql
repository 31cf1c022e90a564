-- Current offers per bank and card name.
WITH cur AS (SELECT * FROM offer_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM offer_snapshots))
SELECT b.bank_name, c.card_name, count(DISTINCT o.offer_id) AS offers
FROM cur o JOIN banks b USING (bank_id) JOIN card_types c ON c.card_type_id = o.card_type_id
GROUP BY b.bank_name, c.card_name ORDER BY bank_name, offers DESC, card_name
