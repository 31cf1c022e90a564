-- Offer id, English month name and run time of the austral records.
WITH r AS (SELECT DISTINCT record_id, dt, title, discount_text, location, recurrence FROM feed_records
           WHERE source = 'austral')
SELECT record_id, md5(concat('austral', title, discount_text, location, recurrence)) AS offer_id,
       strftime(dt, '%B') AS valid_month, CAST(dt AS TIMESTAMP) + INTERVAL 6 HOUR AS scraped_at
FROM r
