-- Per bank: the first preferred date (03-31, 03-30, 03-29) having a QA report, then its greatest run.
WITH qa AS (
  SELECT bank_id, dt, max(run_id) AS run_id,
         list_position([DATE '2026-03-31', DATE '2026-03-30', DATE '2026-03-29'], dt) AS rk
  FROM run_artifacts WHERE zone = 'qa' AND dt IN (DATE '2026-03-31', DATE '2026-03-30', DATE '2026-03-29')
  GROUP BY bank_id, dt),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank_id ORDER BY rk) AS rn FROM qa) WHERE rn = 1)
SELECT b.bank_id, best.dt, best.run_id FROM banks b LEFT JOIN best USING (bank_id)
