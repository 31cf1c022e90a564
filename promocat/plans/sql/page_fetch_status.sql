-- Latest fetch per URL, the number of fetches and whether the latest is usable.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
                  count(*) OVER (PARTITION BY url) AS fetches FROM page_store)
SELECT url, page_id AS latest_page_id, fetches, http_status = 200 AND html IS NOT NULL AS ok FROM r WHERE rn = 1
