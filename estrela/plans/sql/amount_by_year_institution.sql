-- Rows, distinct award ids and planned total per (year, title-cased acronym).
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
institutions AS (
  SELECT id, sigla_instituicao FROM (
    SELECT *, row_number() OVER (
             PARTITION BY id
             ORDER BY coalesce(sigla_instituicao, nome_instituicao, programa) COLLATE en_us DESC NULLS FIRST,
                      sigla_instituicao ASC NULLS LAST, nome_instituicao ASC NULLS LAST, programa ASC NULLS LAST) AS rn
    FROM (SELECT id,
                 array_to_string(list_transform(regexp_extract_all(instituicaoexecutora_sigla, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS sigla_instituicao,
                 array_to_string(list_transform(regexp_extract_all(instituicaoexecutora_nome, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS nome_instituicao,
                 array_to_string(list_transform(regexp_extract_all(programa, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS programa
          FROM silver) WHERE id IS NOT NULL) WHERE rn = 1
),
star AS (
  SELECT s.*, i.sigla_instituicao FROM silver s LEFT JOIN institutions i ON s.id = i.id
)
SELECT ano, sigla_instituicao, count(*) AS awards, count(DISTINCT id_bolsa) AS award_ids,
       sum(valortotalprevisto) AS total_amount
FROM star GROUP BY ano, sigla_instituicao
