-- Per source and day: distinct records, records scraped before the run date, distinct runs.
SELECT source, dt, count(DISTINCT record_id) AS records,
       count(DISTINCT CASE WHEN CAST(scraped_at AS DATE) < dt THEN record_id END) AS late_records,
       count(DISTINCT run_id) AS runs
FROM feed_records GROUP BY source, dt
