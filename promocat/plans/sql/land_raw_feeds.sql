-- Per landed run: distinct records stored and rows landed (repeats included).
SELECT source, dt, run_id, count(DISTINCT record_id) AS record_count, count(*) AS landed_rows
FROM feed_records GROUP BY source, dt, run_id
