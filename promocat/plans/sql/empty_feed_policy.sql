-- Per bank: distinct records landed on 2026-02-15 and ok / warn / fail.
SELECT b.bank_id, coalesce(c.records, 0) AS records,
       CASE WHEN coalesce(c.records, 0) > 0 THEN 'ok' WHEN b.bank_id IN ('litoral', 'valle') THEN 'warn' ELSE 'fail' END AS result
FROM banks b LEFT JOIN (
  SELECT source, count(DISTINCT record_id) AS records FROM feed_records WHERE dt = DATE '2026-02-15' GROUP BY source
) c ON c.source = b.bank_id
