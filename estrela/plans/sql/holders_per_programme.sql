-- Rows, award ids and distinct folded holders per title-cased programme.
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
SELECT array_to_string(list_transform(regexp_extract_all(programa, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS programa, count(*) AS rows, count(DISTINCT id_bolsa) AS award_ids,
       count(DISTINCT nullif(lower(strip_accents(regexp_replace(regexp_replace(bolsista, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))), '')) AS holders
FROM silver GROUP BY 1
