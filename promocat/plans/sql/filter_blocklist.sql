-- Records whose title is not NULL and contains no blocked term (case-insensitive substring).
WITH r AS (SELECT DISTINCT record_id, title FROM feed_records)
SELECT record_id, title FROM r
WHERE title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocab_terms v WHERE v.vocab = 'blocklist'
                  AND contains(lower(r.title), lower(v.term)))
