-- Per resource: kept pages, records, reported total, errors, refetches, gaps and completeness.
WITH pages AS (
  SELECT *, http_status = 200 AND coalesce(TRY_CAST(json_extract(body, '$.success') AS BOOLEAN), false) AS ok,
         coalesce(json_array_length(json_extract(body, '$.result.records')), 0) AS n,
         TRY_CAST(json_extract(body, '$.result.total') AS BIGINT) AS total
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body) FROM datastore_pages)
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_id, page_offset ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM pages WHERE ok
  ) WHERE rn = 1
),
per_resource AS (
  SELECT resource_id, count(*) FILTER (WHERE NOT ok) AS errors, count(*) FILTER (WHERE ok) AS successful,
         max(total) FILTER (WHERE ok) AS reported_total
  FROM pages GROUP BY resource_id
),
ordered AS (
  SELECT resource_id, page_offset, n,
         page_offset <> coalesce(lag(page_offset) OVER w + lag(n) OVER w, 0) AS gap,
         lead(page_offset) OVER w IS NULL AS is_last
  FROM kept WINDOW w AS (PARTITION BY resource_id ORDER BY page_offset)
),
summary AS (
  SELECT resource_id, count(*) AS pages, sum(n) AS records, count(*) FILTER (WHERE gap) AS gaps,
         max(n) FILTER (WHERE is_last) AS last_records
  FROM ordered GROUP BY resource_id
)
SELECT p.resource_id, coalesce(s.pages, 0) AS pages, CAST(coalesce(s.records, 0) AS BIGINT) AS records,
       p.reported_total, p.errors, p.successful - coalesce(s.pages, 0) AS refetches, coalesce(s.gaps, 0) AS gaps,
       coalesce(coalesce(s.gaps, 0) = 0 AND coalesce(s.pages, 0) > 0
                AND (s.records = p.reported_total OR (p.reported_total IS NULL AND s.last_records = 0)), false) AS complete
FROM per_resource p LEFT JOIN summary s USING (resource_id)
