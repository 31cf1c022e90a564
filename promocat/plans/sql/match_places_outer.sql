-- Every place (name over 4 characters) named in each location text; 'stgo' when none is.
WITH g AS (SELECT location_id, lower(strip_accents(trim(commune))) AS name FROM places
           WHERE location_id NOT IN ('stgo', 'all')),
t AS (SELECT DISTINCT location FROM feed_records WHERE location IS NOT NULL),
m AS (SELECT t.location, g.location_id FROM t JOIN g
        ON length(g.name) > 4 AND contains(lower(strip_accents(t.location)), g.name))
SELECT location, location_id FROM m
UNION ALL
SELECT location, 'stgo' FROM t WHERE location NOT IN (SELECT location FROM m)
