-- Current offers per bank name, largest first.
WITH cur AS (SELECT * FROM offer_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM offer_snapshots))
SELECT b.bank_name, count(DISTINCT o.offer_id) AS offers FROM cur o JOIN banks b USING (bank_id)
GROUP BY b.bank_name ORDER BY offers DESC, bank_name
