-- Each distinct raw acronym, name and programme with its title-cased form.
WITH long AS (
  SELECT 'instituicaoexecutora_sigla' AS source_column, instituicaoexecutora_sigla AS raw FROM award_bronze
  UNION ALL SELECT 'instituicaoexecutora_nome', instituicaoexecutora_nome FROM award_bronze
  UNION ALL SELECT 'programa', programa FROM award_bronze
)
SELECT source_column, raw, array_to_string(list_transform(regexp_extract_all(raw, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS titled
FROM (SELECT DISTINCT source_column, raw FROM long WHERE raw IS NOT NULL)
