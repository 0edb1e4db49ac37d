-- Rows and planned total per calendar year and two-month period.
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
)
SELECT CAST(year(data_disponibilizacao) AS INTEGER) AS ano,
       'Bim ' || CAST((month(data_disponibilizacao) + 1) // 2 AS VARCHAR) || 'º' AS bimestre,
       count(*) AS awards, coalesce(sum(valortotalprevisto), 0) AS total_amount
FROM silver WHERE data_disponibilizacao IS NOT NULL GROUP BY 1, 2
