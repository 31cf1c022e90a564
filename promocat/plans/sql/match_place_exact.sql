-- Exact folded-name lookup of every distinct commune text; shared names give the smallest id.
WITH g AS (SELECT lower(strip_accents(trim(commune))) AS name, min(location_id) AS location_id FROM places
           WHERE location_id NOT IN ('stgo', 'all') GROUP BY 1),
t AS (SELECT DISTINCT commune FROM feed_records WHERE commune IS NOT NULL)
SELECT t.commune, g.location_id FROM t
LEFT JOIN g ON lower(strip_accents(trim(t.commune))) = g.name AND lower(strip_accents(trim(t.commune))) <> ''
