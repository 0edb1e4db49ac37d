-- Holder dimension: first non-empty name per award id under ICU root (en-US) collation.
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
named AS (
  SELECT id_bolsa, bolsista FROM silver
  WHERE id_bolsa IS NOT NULL AND bolsista IS NOT NULL AND bolsista <> ''
),
ranked AS (
  SELECT id_bolsa, bolsista,
         row_number() OVER (PARTITION BY id_bolsa ORDER BY bolsista COLLATE en_us, bolsista) AS rn
  FROM named
)
SELECT id_bolsa, bolsista FROM ranked WHERE rn = 1
