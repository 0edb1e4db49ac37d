-- Completeness of each landed award column.
SELECT '_id' AS column_name, count(*) AS rows, count(*) - count(_id) AS nulls,
       count(*) FILTER (WHERE _id = '') AS empty, count(*) FILTER (WHERE regexp_full_match(_id, '\s+')) AS blank,
       count(DISTINCT _id) AS distinct_values
FROM award_bronze
UNION ALL
SELECT 'ano' AS column_name, count(*) AS rows, count(*) - count(ano) AS nulls,
       count(*) FILTER (WHERE ano = '') AS empty, count(*) FILTER (WHERE regexp_full_match(ano, '\s+')) AS blank,
       count(DISTINCT ano) AS distinct_values
FROM award_bronze
UNION ALL
SELECT 'instituicaoexecutora_sigla' AS column_name, count(*) AS rows, count(*) - count(instituicaoexecutora_sigla) AS nulls,
       count(*) FILTER (WHERE instituicaoexecutora_sigla = '') AS empty, count(*) FILTER (WHERE regexp_full_match(instituicaoexecutora_sigla, '\s+')) AS blank,
       count(DISTINCT instituicaoexecutora_sigla) AS distinct_values
FROM award_bronze
UNION ALL
SELECT 'instituicaoexecutora_nome' AS column_name, count(*) AS rows, count(*) - count(instituicaoexecutora_nome) AS nulls,
       count(*) FILTER (WHERE instituicaoexecutora_nome = '') AS empty, count(*) FILTER (WHERE regexp_full_match(instituicaoexecutora_nome, '\s+')) AS blank,
       count(DISTINCT instituicaoexecutora_nome) AS distinct_values
FROM award_bronze
UNION ALL
SELECT 'programa' AS column_name, count(*) AS rows, count(*) - count(programa) AS nulls,
       count(*) FILTER (WHERE programa = '') AS empty, count(*) FILTER (WHERE regexp_full_match(programa, '\s+')) AS blank,
       count(DISTINCT programa) AS distinct_values
FROM award_bronze
UNION ALL
SELECT 'idbolsa' AS column_name, count(*) AS rows, count(*) - count(idbolsa) AS nulls,
       count(*) FILTER (WHERE idbolsa = '') AS empty, count(*) FILTER (WHERE regexp_full_match(idbolsa, '\s+')) AS blank,
       count(DISTINCT idbolsa) AS distinct_values
FROM award_bronze
UNION ALL
SELECT 'bolsista' AS column_name, count(*) AS rows, count(*) - count(bolsista) AS nulls,
       count(*) FILTER (WHERE bolsista = '') AS empty, count(*) FILTER (WHERE regexp_full_match(bolsista, '\s+')) AS blank,
       count(DISTINCT bolsista) AS distinct_values
FROM award_bronze
UNION ALL
SELECT 'valortotalprevisto' AS column_name, count(*) AS rows, count(*) - count(valortotalprevisto) AS nulls,
       count(*) FILTER (WHERE valortotalprevisto = '') AS empty, count(*) FILTER (WHERE regexp_full_match(valortotalprevisto, '\s+')) AS blank,
       count(DISTINCT valortotalprevisto) AS distinct_values
FROM award_bronze
UNION ALL
SELECT 'datadisponibilizacao' AS column_name, count(*) AS rows, count(*) - count(datadisponibilizacao) AS nulls,
       count(*) FILTER (WHERE datadisponibilizacao = '') AS empty, count(*) FILTER (WHERE regexp_full_match(datadisponibilizacao, '\s+')) AS blank,
       count(DISTINCT datadisponibilizacao) AS distinct_values
FROM award_bronze
