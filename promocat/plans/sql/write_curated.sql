-- Per source and run: distinct records written, and their input files (the table is one file).
SELECT source, dt, run_id, count(DISTINCT record_id) AS rows, CAST(1 AS BIGINT) AS files
FROM feed_records GROUP BY source, dt, run_id
