-- Folded holder names holding two or more award ids.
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
named AS (SELECT nullif(lower(strip_accents(regexp_replace(regexp_replace(bolsista, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))), '') AS holder_name, id_bolsa FROM silver)
SELECT holder_name, count(DISTINCT id_bolsa) AS award_ids, count(*) AS rows
FROM named WHERE holder_name IS NOT NULL GROUP BY holder_name HAVING count(DISTINCT id_bolsa) >= 2
