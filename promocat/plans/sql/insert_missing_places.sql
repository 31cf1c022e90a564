-- Gazetteer plus communes named by feeds whose derived id is new.
WITH c AS (SELECT DISTINCT trim(commune) AS name FROM feed_records WHERE commune IS NOT NULL AND trim(commune) <> ''),
k AS (SELECT regexp_replace(lower(strip_accents(name)), '[^a-z0-9]', '', 'g') AS location_id, min(name) AS commune
      FROM c GROUP BY 1)
SELECT location_id, commune, region, location_type FROM places
UNION ALL
SELECT location_id, commune, CAST(NULL AS VARCHAR), 'commune' FROM k
WHERE location_id NOT IN (SELECT location_id FROM places)
