-- Award ids by the month of their first availability date.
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
per_id AS (
  SELECT id_bolsa, min(data_disponibilizacao) AS first_date, count(*) AS rows
  FROM silver WHERE id_bolsa IS NOT NULL GROUP BY id_bolsa
)
SELECT strftime(first_date, '%Y-%m') AS ano_mes, count(*) AS new_award_ids, CAST(sum(rows) AS BIGINT) AS rows
FROM per_id WHERE first_date IS NOT NULL GROUP BY 1
