-- Per bank: the greatest run of 2026-02-15, its distinct records, loaded or missing.
WITH runs AS (SELECT source, max(run_id) AS run_id FROM feed_records WHERE dt = DATE '2026-02-15' GROUP BY source),
counts AS (SELECT f.source, count(DISTINCT f.record_id) AS n FROM feed_records f
           JOIN runs USING (source, run_id) WHERE f.dt = DATE '2026-02-15' GROUP BY f.source)
SELECT b.bank_id, runs.run_id, coalesce(counts.n, 0) AS record_count,
       CASE WHEN runs.run_id IS NOT NULL THEN 'loaded' ELSE 'missing' END AS status
FROM banks b LEFT JOIN runs ON runs.source = b.bank_id LEFT JOIN counts ON counts.source = b.bank_id
