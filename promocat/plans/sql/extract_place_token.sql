-- Place token: after the last dash (andino), or inside the first parentheses (sur).
WITH r AS (SELECT DISTINCT record_id, source, location FROM feed_records
           WHERE source IN ('andino', 'sur') AND location IS NOT NULL)
SELECT record_id, source,
       CASE WHEN source = 'andino' THEN trim(regexp_extract(location, '([^-]*)$', 1))
            WHEN regexp_matches(location, '\(([^)]*)\)') THEN regexp_extract(location, '\(([^)]*)\)', 1) END AS place_token
FROM r
