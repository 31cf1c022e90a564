-- Source by check statuses of each source's newest QA report; N/A for gaps.
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank_id ORDER BY dt DESC, run_id DESC, written_at DESC) AS rn
                 FROM run_artifacts WHERE zone = 'qa') WHERE rn = 1),
grid AS (SELECT bank_id, unnest(['M1_volume', 'M2_location', 'M3_valid_days', 'M4_card_type', 'M5_discount_range',
                                 'M6_unlimited', 'M7_expiry']) AS "check" FROM banks)
SELECT g.bank_id, g."check", coalesce(n.checks[g."check"].status, 'N/A') AS status,
       CASE WHEN n.bank_id IS NOT NULL THEN coalesce(n.passed, false) END AS all_passed
FROM grid g LEFT JOIN newest n USING (bank_id)
