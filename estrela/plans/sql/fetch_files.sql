-- Latest download of each file-routed resource's catalogue URL.
WITH parsed AS (
  SELECT package_id, fetched_at,
         from_json(body, '{"success":"BOOLEAN","result":{"resources":[{"id":"VARCHAR","name":"VARCHAR","url":"VARCHAR","format":"VARCHAR","encoding":"VARCHAR","datastore_active":"BOOLEAN"}]}}') AS j
  FROM portal_packages WHERE http_status = 200
),
resources AS (
  SELECT package_id, fetched_at, generate_subscripts(j.result.resources, 1) - 1 AS position, unnest(j.result.resources) AS r
  FROM parsed WHERE j.success
),
catalog AS (
  SELECT package_id, fetched_at, CAST(position AS INTEGER) AS position, r.id AS resource_id, r.name AS name,
         coalesce(r.url, '') AS url, lower(coalesce(r.format, '')) AS format,
         coalesce(nullif(r.encoding, ''), 'utf-8') AS encoding, coalesce(r.datastore_active, false) AS datastore_active
  FROM resources
),
slugged AS (
  SELECT *, coalesce(nullif(regexp_replace(regexp_replace(regexp_replace(
             lower(regexp_replace(coalesce(nullif(name, ''), nullif(resource_id, ''), 'recurso'), '^\s+|\s+$', '', 'g')),
             '[^a-z0-9_-]+', '-', 'g'), '-{2,}', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'recurso') AS slug
  FROM catalog
),
tabular AS (SELECT * FROM slugged WHERE NOT contains(slug, 'datapackage')),
pages AS (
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
counts AS (SELECT resource_id, CAST(sum(n) AS BIGINT) AS records FROM kept GROUP BY resource_id),
routed AS (
  SELECT t.*, CASE WHEN coalesce(t.resource_id, '') <> '' AND datastore_active AND coalesce(records, 0) > 0 THEN 'datastore'
                   WHEN url <> '' THEN 'file' ELSE 'skip' END AS route
  FROM tabular t LEFT JOIN counts c ON c.resource_id = t.resource_id
),
candidates AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.resource_id ORDER BY f.fetched_at DESC, f.file_id DESC) AS rn
  FROM landed_files f JOIN routed r ON f.resource_id = r.resource_id AND f.url = r.url AND r.route = 'file'
)
SELECT r.resource_id, r.slug, c.file_id, c.http_status, c.content_type, CAST(octet_length(c.content) AS BIGINT) AS bytes
FROM routed r LEFT JOIN (SELECT * FROM candidates WHERE rn = 1) c ON c.resource_id = r.resource_id
WHERE r.route = 'file'
