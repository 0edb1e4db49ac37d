-- Silver as it stood at the end of each day of the update feed: its rows, and whole rows that left and came.
WITH silver AS (
  SELECT
    _id AS id,
    CASE WHEN regexp_full_match(ano, '-?[0-9]+') THEN TRY_CAST(ano AS INTEGER) END AS ano,
    instituicaoexecutora_sigla,
    instituicaoexecutora_nome,
    programa,
    idbolsa AS id_bolsa,
    bolsista,
    CASE WHEN regexp_full_match(valortotalprevisto, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(valortotalprevisto AS DOUBLE) END AS valortotalprevisto,
    CASE WHEN regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(datadisponibilizacao AS DATE) END AS data_disponibilizacao
  FROM award_bronze
),
checked AS (
  SELECT *,
    ano IS NOT NULL AND NOT coalesce(regexp_full_match(ano, '-?[0-9]+') AND TRY_CAST(ano AS INTEGER) IS NOT NULL, false) AS bad_ano,
    valortotalprevisto IS NOT NULL AND NOT coalesce(regexp_full_match(valortotalprevisto, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND TRY_CAST(valortotalprevisto AS DOUBLE) IS NOT NULL, false) AS bad_amount,
    datadisponibilizacao IS NOT NULL AND NOT coalesce(regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(datadisponibilizacao AS DATE) IS NOT NULL, false) AS bad_date
  FROM (SELECT DISTINCT * FROM award_updates)
),
valid AS (
  SELECT update_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, _id AS id, TRY_CAST(ano AS INTEGER) AS ano,
         instituicaoexecutora_sigla, instituicaoexecutora_nome, programa, idbolsa AS id_bolsa, bolsista,
         TRY_CAST(valortotalprevisto AS DOUBLE) AS valortotalprevisto, TRY_CAST(datadisponibilizacao AS DATE) AS data_disponibilizacao
  FROM checked WHERE _id IS NOT NULL AND NOT (bad_ano OR bad_amount OR bad_date)
),
days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS k
  FROM (SELECT DISTINCT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM award_updates)
),
first_days AS (SELECT id, min(day) AS day FROM valid GROUP BY id),
known AS (
  SELECT k, v.* EXCLUDE (day), row_number() OVER (PARTITION BY k, id ORDER BY update_id DESC) AS rn
  FROM days d JOIN valid v ON v.day <= d.day
),
versions AS (
  SELECT 0 AS k, * FROM silver
  UNION ALL
  SELECT d.k, s.* FROM days d CROSS JOIN silver s LEFT JOIN first_days f ON f.id = s.id WHERE f.day IS NULL OR f.day > d.day
  UNION ALL
  SELECT k, * EXCLUDE (k, update_id, rn) FROM known WHERE rn = 1
),
changes AS (
  SELECT k, sum(n) AS n FROM (
    SELECT *, 1 AS n FROM versions
    UNION ALL
    SELECT * REPLACE (k + 1 AS k), -1 AS n FROM versions
  ) GROUP BY k, id, ano, instituicaoexecutora_sigla, instituicaoexecutora_nome, programa, id_bolsa, bolsista, valortotalprevisto, data_disponibilizacao
)
SELECT d.day, (SELECT count(*) FROM versions v WHERE v.k = d.k) AS rows,
       CAST(sum(greatest(-c.n, 0)) AS BIGINT) AS removed, CAST(sum(greatest(c.n, 0)) AS BIGINT) AS added
FROM days d JOIN changes c ON c.k = d.k GROUP BY d.day, d.k
