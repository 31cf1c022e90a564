-- One record per listing card with a data-name attribute, from its data attributes.
WITH p AS (
  SELECT page_id, regexp_replace(regexp_replace(regexp_replace(html,
           '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '(?is)<style[^>]*>.*?</style\s*>', '', 'g'),
           '(?s)<!--.*?-->', '', 'g') AS h
  FROM page_store WHERE page_kind = 'listing' AND http_status = 200 AND html IS NOT NULL),
t AS (
  SELECT page_id, list_filter(regexp_extract_all(h, '<[A-Za-z][A-Za-z0-9]*\s[^>]*class="card"[^>]*>'),
                              lambda x: regexp_matches(x, '\sdata-name=["'']')) AS tags FROM p),
e AS (SELECT page_id, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS pos FROM t),
a AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos,
         coalesce(nullif(regexp_extract(tag, '\sdata-name=(?:"([^"]*)"|''([^'']*)'')', 1), ''),
                  regexp_extract(tag, '\sdata-name=(?:"([^"]*)"|''([^'']*)'')', 2)) AS name,
         CASE WHEN regexp_matches(tag, '\sdata-discount=(?:"([^"]*)"|''([^'']*)'')') THEN
           coalesce(nullif(regexp_extract(tag, '\sdata-discount=(?:"([^"]*)"|''([^'']*)'')', 1), ''),
                    regexp_extract(tag, '\sdata-discount=(?:"([^"]*)"|''([^'']*)'')', 2)) END AS disc,
         CASE WHEN regexp_matches(tag, '\sdata-validity=(?:"([^"]*)"|''([^'']*)'')') THEN
           coalesce(nullif(regexp_extract(tag, '\sdata-validity=(?:"([^"]*)"|''([^'']*)'')', 1), ''),
                    regexp_extract(tag, '\sdata-validity=(?:"([^"]*)"|''([^'']*)'')', 2)) END AS validity,
         CASE WHEN regexp_matches(tag, '\sdata-zones=(?:"([^"]*)"|''([^'']*)'')') THEN
           coalesce(nullif(regexp_extract(tag, '\sdata-zones=(?:"([^"]*)"|''([^'']*)'')', 1), ''),
                    regexp_extract(tag, '\sdata-zones=(?:"([^"]*)"|''([^'']*)'')', 2)) END AS zones_json
  FROM e)
SELECT page_id, pos, name,
       try_cast(nullif(regexp_extract(disc, '[0-9]+'), '') AS INTEGER) AS discount_pct, validity,
       CASE WHEN json_valid(zones_json) AND json_type(zones_json) = 'ARRAY'
            THEN list_transform(from_json(zones_json, '[{"nombre":"VARCHAR"}]'), lambda z: z.nombre)
            ELSE CAST([] AS VARCHAR[]) END AS zones
FROM a
