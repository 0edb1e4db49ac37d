-- Holder dimension over the merged silver table.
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
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_id DESC) AS rn
    FROM checked WHERE _id IS NOT NULL AND NOT (bad_ano OR bad_amount OR bad_date)
  ) WHERE rn = 1
),
merged AS (
  SELECT * FROM silver WHERE id IS NULL OR id NOT IN (SELECT _id FROM latest)
  UNION ALL
  SELECT _id, TRY_CAST(ano AS INTEGER), instituicaoexecutora_sigla, instituicaoexecutora_nome, programa, idbolsa, bolsista,
         TRY_CAST(valortotalprevisto AS DOUBLE), TRY_CAST(datadisponibilizacao AS DATE)
  FROM latest
)
SELECT id_bolsa, bolsista FROM (
  SELECT id_bolsa, bolsista,
         row_number() OVER (PARTITION BY id_bolsa ORDER BY bolsista COLLATE en_us, bolsista) AS rn
  FROM merged WHERE id_bolsa IS NOT NULL AND bolsista IS NOT NULL AND bolsista <> ''
) WHERE rn = 1
