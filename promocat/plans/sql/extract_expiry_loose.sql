-- Expiry from independent parts: first 20xx four-digit run, earliest month named, first 1-2 digit run.
WITH r AS (SELECT DISTINCT record_id, conditions FROM feed_records),
x AS (
  SELECT record_id,
         try_cast(nullif(regexp_extract(conditions, '(?:^|[^0-9])(20[0-9]{2})(?:[^0-9]|$)', 1), '') AS INTEGER) AS y,
         CASE WHEN contains(lower(conditions), 'enero') THEN 1 WHEN contains(lower(conditions), 'febrero') THEN 2
              WHEN contains(lower(conditions), 'marzo') THEN 3 WHEN contains(lower(conditions), 'abril') THEN 4
              WHEN contains(lower(conditions), 'mayo') THEN 5 WHEN contains(lower(conditions), 'junio') THEN 6
              WHEN contains(lower(conditions), 'julio') THEN 7 WHEN contains(lower(conditions), 'agosto') THEN 8
              WHEN contains(lower(conditions), 'septiembre') THEN 9 WHEN contains(lower(conditions), 'octubre') THEN 10
              WHEN contains(lower(conditions), 'noviembre') THEN 11 WHEN contains(lower(conditions), 'diciembre') THEN 12
         END AS m,
         try_cast(nullif(regexp_extract(conditions, '(?:^|[^0-9])([0-9]{1,2})(?:[^0-9]|$)', 1), '') AS INTEGER) AS d
  FROM r)
SELECT record_id,
       CASE WHEN y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
            THEN try_cast(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS expiration_date
FROM x
