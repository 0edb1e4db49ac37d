-- Versioned history of each source row's title-cased institution and programme.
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
titled AS (
  SELECT id,
         array_to_string(list_transform(regexp_extract_all(instituicaoexecutora_sigla, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS sigla_instituicao,
         array_to_string(list_transform(regexp_extract_all(instituicaoexecutora_nome, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS nome_instituicao,
         array_to_string(list_transform(regexp_extract_all(programa, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS programa
  FROM silver
),
institutions AS (
  SELECT id, sigla_instituicao, nome_instituicao, programa FROM (
    SELECT *, row_number() OVER (
             PARTITION BY id
             ORDER BY coalesce(sigla_instituicao, nome_instituicao, programa) COLLATE en_us DESC NULLS FIRST,
                      sigla_instituicao ASC NULLS LAST, nome_instituicao ASC NULLS LAST, programa ASC NULLS LAST) AS rn
    FROM titled WHERE id IS NOT NULL) WHERE rn = 1
),
events AS (
  SELECT id, sigla_instituicao, nome_instituicao, programa, CAST(NULL AS BIGINT) AS from_update_id FROM institutions
  UNION ALL
  SELECT _id, array_to_string(list_transform(regexp_extract_all(instituicaoexecutora_sigla, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), ''), array_to_string(list_transform(regexp_extract_all(instituicaoexecutora_nome, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), ''), array_to_string(list_transform(regexp_extract_all(programa, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), ''), update_id
  FROM checked WHERE _id IS NOT NULL AND NOT (bad_ano OR bad_amount OR bad_date)
),
flagged AS (
  SELECT *,
         row_number() OVER w = 1
         OR lag(sigla_instituicao) OVER w IS DISTINCT FROM sigla_instituicao
         OR lag(nome_instituicao) OVER w IS DISTINCT FROM nome_instituicao
         OR lag(programa) OVER w IS DISTINCT FROM programa AS opens
  FROM events
  WINDOW w AS (PARTITION BY id ORDER BY from_update_id NULLS FIRST)
),
versions AS (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY from_update_id NULLS FIRST) AS INTEGER) AS version,
         sigla_instituicao, nome_instituicao, programa, from_update_id
  FROM flagged WHERE opens
)
SELECT *, version = max(version) OVER (PARTITION BY id) AS is_current FROM versions
