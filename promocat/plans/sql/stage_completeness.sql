-- For each bank's newest raw run: curated and QA present, published, raw count, QA flag.
WITH raw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank_id ORDER BY dt DESC, run_id DESC, written_at DESC) AS rn
                 FROM run_artifacts WHERE zone = 'raw') WHERE rn = 1),
z AS (
  SELECT a.bank_id, a.dt, a.run_id,
         count(*) FILTER (WHERE a.zone = 'curated') AS cur, count(*) FILTER (WHERE a.zone = 'qa') AS qa,
         count(*) FILTER (WHERE a.zone = 'public') AS pub
  FROM run_artifacts a JOIN raw USING (bank_id, dt, run_id) GROUP BY a.bank_id, a.dt, a.run_id),
qa AS (
  SELECT * FROM (SELECT a.bank_id, a.passed, row_number() OVER (PARTITION BY a.bank_id ORDER BY a.written_at DESC) AS rn
                 FROM run_artifacts a JOIN raw USING (bank_id, dt, run_id) WHERE a.zone = 'qa') WHERE rn = 1)
SELECT b.bank_id, raw.dt, raw.run_id, coalesce(z.cur > 0, false) AS has_curated, coalesce(z.qa > 0, false) AS has_qa,
       coalesce(z.pub > 0, false) AS published, raw.record_count, qa.passed
FROM banks b LEFT JOIN raw USING (bank_id) LEFT JOIN z USING (bank_id) LEFT JOIN qa USING (bank_id)
