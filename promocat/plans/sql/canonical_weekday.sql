-- Day name of every distinct printed active_days token.
WITH t AS (SELECT DISTINCT token FROM (SELECT unnest(active_days) AS token FROM feed_records) WHERE token IS NOT NULL),
k AS (SELECT token, regexp_replace(trim(lower(strip_accents(token))), 's$', '') AS key FROM t)
SELECT token,
       CASE WHEN key IN ('lune', 'lun', 'lu') THEN 'Lunes'
            WHEN key IN ('marte', 'mar', 'ma') THEN 'Martes'
            WHEN key IN ('miercole', 'mie', 'mi') THEN 'Miércoles'
            WHEN key IN ('jueve', 'jue', 'ju') THEN 'Jueves'
            WHEN key IN ('vierne', 'vie', 'vi') THEN 'Viernes'
            WHEN key IN ('sabado', 'sab', 'sa') THEN 'Sábado'
            WHEN key IN ('domingo', 'dom', 'do') THEN 'Domingo' END AS valid_days
FROM k
