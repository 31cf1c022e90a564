-- One row per pipe-separated piece of the pacifico locations, pieces untrimmed.
WITH r AS (SELECT DISTINCT record_id, string_split(location, '|') AS parts FROM feed_records
           WHERE source = 'pacifico' AND location IS NOT NULL),
e AS (SELECT record_id, parts, unnest(generate_series(1, len(parts))) AS pos FROM r)
SELECT record_id, CAST(pos AS INTEGER) AS pos, parts[pos] AS place_token FROM e
