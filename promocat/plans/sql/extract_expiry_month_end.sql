-- Expiry as the last day of the earliest month named; year is the first 202x, else 2026.
WITH r AS (SELECT DISTINCT record_id, conditions FROM feed_records),
x AS (
  SELECT record_id,
         coalesce(try_cast(nullif(regexp_extract(conditions, '202[0-9]', 0), '') AS INTEGER), 2026) AS y,
         CASE WHEN contains(lower(conditions), 'enero') THEN 1 WHEN contains(lower(conditions), 'febrero') THEN 2
              WHEN contains(lower(conditions), 'marzo') THEN 3 WHEN contains(lower(conditions), 'abril') THEN 4
              WHEN contains(lower(conditions), 'mayo') THEN 5 WHEN contains(lower(conditions), 'junio') THEN 6
              WHEN contains(lower(conditions), 'julio') THEN 7 WHEN contains(lower(conditions), 'agosto') THEN 8
              WHEN contains(lower(conditions), 'septiembre') THEN 9 WHEN contains(lower(conditions), 'octubre') THEN 10
              WHEN contains(lower(conditions), 'noviembre') THEN 11 WHEN contains(lower(conditions), 'diciembre') THEN 12
         END AS m
  FROM r)
SELECT record_id, CASE WHEN m IS NOT NULL THEN last_day(make_date(y, m, 1)) END AS expiration_date FROM x
