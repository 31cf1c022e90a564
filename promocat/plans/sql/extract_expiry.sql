-- Expiry: a real ISO date field, else the first 'D de <mes> [de] YYYY' of the conditions.
WITH r AS (SELECT DISTINCT record_id, expiration_date, conditions FROM feed_records),
x AS (
  SELECT record_id,
         CASE WHEN regexp_full_match(trim(expiration_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(trim(expiration_date) AS DATE) END AS iso,
         regexp_extract(conditions, '([0-9]{1,2}) de (\p{L}+)(?: de | )([0-9]{4})', 0) AS found,
         try_cast(regexp_extract(conditions, '([0-9]{1,2}) de (\p{L}+)(?: de | )([0-9]{4})', 1) AS INTEGER) AS d,
         list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre',
                        'octubre','noviembre','diciembre'],
                       lower(regexp_extract(conditions, '([0-9]{1,2}) de (\p{L}+)(?: de | )([0-9]{4})', 2))) AS m,
         try_cast(regexp_extract(conditions, '([0-9]{1,2}) de (\p{L}+)(?: de | )([0-9]{4})', 3) AS INTEGER) AS y
  FROM r)
SELECT record_id,
       coalesce(iso, CASE WHEN found <> '' AND m IS NOT NULL
                          THEN try_cast(printf('%04d-%02d-%02d', y, m, d) AS DATE) END) AS expiration_date
FROM x
