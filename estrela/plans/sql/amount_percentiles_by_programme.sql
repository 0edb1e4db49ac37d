-- Nearest-rank median and 90th percentile of planned amounts per raw programme.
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
ranked AS (
  SELECT programa, valortotalprevisto AS v,
         row_number() OVER (PARTITION BY programa ORDER BY valortotalprevisto) AS pos,
         count(valortotalprevisto) OVER (PARTITION BY programa) AS n
  FROM silver WHERE valortotalprevisto IS NOT NULL
),
programmes AS (SELECT DISTINCT programa FROM silver)
SELECT p.programa, coalesce(max(r.n), 0) AS n,
       max(CASE WHEN r.pos = (r.n + 1) // 2 THEN r.v END) AS p50,
       max(CASE WHEN r.pos = (9 * r.n + 9) // 10 THEN r.v END) AS p90
FROM programmes p LEFT JOIN ranked r ON r.programa IS NOT DISTINCT FROM p.programa
GROUP BY p.programa
