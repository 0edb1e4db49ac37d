-- Resource owning each slug: the last processed, with the number of candidates.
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
tabular AS (SELECT * FROM slugged WHERE NOT contains(slug, 'datapackage'))
SELECT slug, resource_id, candidates FROM (
  SELECT slug, resource_id,
         row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, package_id DESC, position DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY slug) AS INTEGER) AS candidates
  FROM tabular
) WHERE rn = 1
