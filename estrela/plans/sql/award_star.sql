-- Fact rows joined to the institution, holder and calendar dimensions.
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
holders AS (
  SELECT id_bolsa, bolsista FROM (
    SELECT id_bolsa, bolsista,
           row_number() OVER (PARTITION BY id_bolsa ORDER BY bolsista COLLATE en_us, bolsista) AS rn
    FROM silver WHERE id_bolsa IS NOT NULL AND bolsista IS NOT NULL AND bolsista <> '') WHERE rn = 1
),
bounds AS (SELECT min(data_disponibilizacao) AS lo, max(data_disponibilizacao) AS hi FROM silver),
calendar AS (
  SELECT d AS data, strftime(d, '%Y-%m') AS ano_mes,
         ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][month(d)] AS nome_mes,
         'Tri ' || CAST(quarter(d) AS VARCHAR) || 'º' AS trimestre
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds WHERE lo IS NOT NULL)
)
SELECT f.id, f.ano, f.id_bolsa, f.valortotalprevisto, f.data_disponibilizacao,
       i.sigla_instituicao, i.nome_instituicao, i.programa, h.bolsista, c.ano_mes, c.nome_mes, c.trimestre
FROM silver f
LEFT JOIN institutions i ON f.id = i.id
LEFT JOIN holders h ON f.id_bolsa = h.id_bolsa
LEFT JOIN calendar c ON c.data = f.data_disponibilizacao
