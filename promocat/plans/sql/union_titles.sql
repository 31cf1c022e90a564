-- Distinct (title, category) pairs over all sources.
SELECT DISTINCT title, category FROM feed_records WHERE title IS NOT NULL
