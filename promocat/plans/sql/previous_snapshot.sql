-- For each day of 2026-01-01 .. 2026-03-31, the latest snapshot date strictly before it.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
d AS (SELECT DISTINCT snapshot_date FROM offer_snapshots)
SELECT day, (SELECT max(snapshot_date) FROM d WHERE snapshot_date < day) AS prev_snapshot_date FROM days
