-- Distinct non-NULL titles per feed category; NULL category is its own group.
SELECT category, count(DISTINCT title) AS titles FROM feed_records GROUP BY category
