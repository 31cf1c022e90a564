-- Cap in currency mode: 'sin tope' first, then a positive amount field, then cue ... '$' amount in the conditions.
WITH r AS (SELECT DISTINCT record_id, discount_cap, conditions FROM feed_records),
x AS (
  SELECT record_id,
         contains(lower(conditions), 'sin tope') AS no_cap,
         regexp_full_match(trim(discount_cap), '[0-9]+(?:\.[0-9]+)*')
           AND try_cast(replace(trim(discount_cap), '.', '') AS DECIMAL(38,0)) > 0 AS field_ok,
         try_cast(replace(trim(discount_cap), '.', '') AS INTEGER) AS field_value,
         regexp_extract(conditions, '(?i)(?:tope|hasta|máximo|maximo)[^0-9$]{0,20}\$\s*([0-9]+(?:\.[0-9]+)*)', 1) AS found
  FROM r)
SELECT record_id,
       CASE WHEN no_cap THEN NULL WHEN field_ok THEN field_value
            WHEN found <> '' THEN try_cast(replace(found, '.', '') AS INTEGER) END AS discount_cap,
       CASE WHEN no_cap THEN true WHEN field_ok OR found <> '' THEN false END AS discount_cap_is_unlimited
FROM x
