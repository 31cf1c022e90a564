-- Longest gazetteer name contained in every distinct location text, then the smallest id.
WITH g AS (SELECT location_id, lower(strip_accents(trim(commune))) AS name FROM places
           WHERE location_id NOT IN ('stgo', 'all')),
t AS (SELECT DISTINCT location FROM feed_records WHERE location IS NOT NULL),
m AS (SELECT t.location, g.location_id,
             row_number() OVER (PARTITION BY t.location ORDER BY length(g.name) DESC, g.location_id) AS rn
      FROM t JOIN g ON length(g.name) > 0 AND contains(lower(strip_accents(t.location)), g.name))
SELECT t.location, m.location_id FROM t LEFT JOIN m ON t.location = m.location AND m.rn = 1
