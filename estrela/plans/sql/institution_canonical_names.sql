-- Most frequent spacing-normalised institution name per trimmed, upper-cased acronym.
WITH rows AS (
  SELECT upper(regexp_replace(instituicaoexecutora_sigla, '^\s+|\s+$', '', 'g')) AS sigla_key,
         instituicaoexecutora_sigla AS raw_sigla,
         regexp_replace(regexp_replace(instituicaoexecutora_nome, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name
  FROM award_bronze WHERE instituicaoexecutora_sigla IS NOT NULL
),
per_key AS (SELECT sigla_key, count(DISTINCT raw_sigla) AS spellings, count(*) AS rows FROM rows GROUP BY sigla_key),
names AS (SELECT sigla_key, name, count(*) AS c FROM rows WHERE name IS NOT NULL GROUP BY 1, 2),
best AS (SELECT sigla_key, name FROM (
  SELECT *, row_number() OVER (PARTITION BY sigla_key ORDER BY c DESC, name) AS rn FROM names) WHERE rn = 1)
SELECT per_key.sigla_key, best.name AS canonical_name, spellings, rows
FROM per_key LEFT JOIN best USING (sigla_key)
