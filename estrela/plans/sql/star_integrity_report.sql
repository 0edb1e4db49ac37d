-- Fact rows whose keys find no dimension row, and null keys.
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
holders AS (SELECT DISTINCT id_bolsa FROM silver WHERE id_bolsa IS NOT NULL AND bolsista IS NOT NULL AND bolsista <> ''),
institutions AS (SELECT DISTINCT id FROM silver WHERE id IS NOT NULL),
bounds AS (SELECT min(data_disponibilizacao) AS lo, max(data_disponibilizacao) AS hi FROM silver),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds WHERE lo IS NOT NULL)
SELECT count(*) AS fact_rows,
       count(*) FILTER (WHERE f.id_bolsa IS NOT NULL AND h.id_bolsa IS NULL) AS missing_holder,
       count(*) FILTER (WHERE f.id IS NOT NULL AND i.id IS NULL) AS missing_institution,
       count(*) FILTER (WHERE f.data_disponibilizacao IS NOT NULL AND c.d IS NULL) AS missing_day,
       count(*) FILTER (WHERE f.id IS NULL) AS null_ids,
       count(*) FILTER (WHERE f.id_bolsa IS NULL) AS null_award_ids,
       count(*) FILTER (WHERE f.data_disponibilizacao IS NULL) AS null_dates
FROM silver f
LEFT JOIN holders h ON f.id_bolsa = h.id_bolsa
LEFT JOIN institutions i ON f.id = i.id
LEFT JOIN days c ON f.data_disponibilizacao = c.d
