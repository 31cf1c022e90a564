-- Third and fourth description lines of the litoral records.
WITH r AS (SELECT DISTINCT record_id, description FROM feed_records
           WHERE source = 'litoral' AND description IS NOT NULL)
SELECT record_id, string_split(description, chr(10))[3] AS venue_line,
       string_split(description, chr(10))[4] AS day_line
FROM r
