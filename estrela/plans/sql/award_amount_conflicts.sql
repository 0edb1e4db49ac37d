-- Award ids whose rows disagree on the planned amount.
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
SELECT id_bolsa, count(DISTINCT valortotalprevisto) AS amounts, min(valortotalprevisto) AS min_amount,
       max(valortotalprevisto) AS max_amount, count(*) AS rows
FROM silver WHERE id_bolsa IS NOT NULL GROUP BY id_bolsa HAVING count(DISTINCT valortotalprevisto) >= 2
