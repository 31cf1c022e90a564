-- litoral location texts joined to every contained place name over 5 characters.
WITH g AS (SELECT location_id, commune, lower(strip_accents(trim(commune))) AS name FROM places
           WHERE location_id NOT IN ('stgo', 'all')),
t AS (SELECT DISTINCT location FROM feed_records WHERE location IS NOT NULL AND source = 'litoral')
SELECT t.location, g.location_id, g.commune AS matched_name FROM t JOIN g
  ON length(g.name) > 5 AND contains(lower(strip_accents(t.location)), g.name)
