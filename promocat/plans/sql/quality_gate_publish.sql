-- Per bank, the newest run whose latest QA report passed and that has a curated file.
WITH qa AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank_id, dt, run_id ORDER BY written_at DESC) AS rn
                 FROM run_artifacts WHERE zone = 'qa') WHERE rn = 1),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank_id, dt, run_id ORDER BY written_at DESC) AS rn
                 FROM run_artifacts WHERE zone = 'curated') WHERE rn = 1),
ok AS (SELECT qa.bank_id, qa.dt, qa.run_id, cur.record_count FROM qa JOIN cur USING (bank_id, dt, run_id)
       WHERE qa.passed),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank_id ORDER BY dt DESC, run_id DESC) AS rn FROM ok)
         WHERE rn = 1)
SELECT b.bank_id, best.dt AS published_dt, best.run_id AS published_run_id, best.record_count
FROM banks b LEFT JOIN best USING (bank_id)
