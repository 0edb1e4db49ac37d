-- Type every non-null value of each landed award column fits, tried in a fixed order.
SELECT '_id' AS column_name, CASE
    WHEN count(_id) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(_id, '-?[0-9]+') AND TRY_CAST(_id AS BIGINT) IS NOT NULL) FILTER (WHERE _id IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(_id, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(_id AS DOUBLE) IS NOT NULL) FILTER (WHERE _id IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(_id AS DATE) IS NOT NULL) FILTER (WHERE _id IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(_id, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE _id IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(_id) IN ('true', 'false')) FILTER (WHERE _id IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
UNION ALL
SELECT 'ano' AS column_name, CASE
    WHEN count(ano) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(ano, '-?[0-9]+') AND TRY_CAST(ano AS BIGINT) IS NOT NULL) FILTER (WHERE ano IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(ano, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(ano AS DOUBLE) IS NOT NULL) FILTER (WHERE ano IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(ano, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(ano AS DATE) IS NOT NULL) FILTER (WHERE ano IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(ano, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(ano, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE ano IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(ano) IN ('true', 'false')) FILTER (WHERE ano IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
UNION ALL
SELECT 'instituicaoexecutora_sigla' AS column_name, CASE
    WHEN count(instituicaoexecutora_sigla) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(instituicaoexecutora_sigla, '-?[0-9]+') AND TRY_CAST(instituicaoexecutora_sigla AS BIGINT) IS NOT NULL) FILTER (WHERE instituicaoexecutora_sigla IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(instituicaoexecutora_sigla, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(instituicaoexecutora_sigla AS DOUBLE) IS NOT NULL) FILTER (WHERE instituicaoexecutora_sigla IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(instituicaoexecutora_sigla, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(instituicaoexecutora_sigla AS DATE) IS NOT NULL) FILTER (WHERE instituicaoexecutora_sigla IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(instituicaoexecutora_sigla, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(instituicaoexecutora_sigla, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE instituicaoexecutora_sigla IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(instituicaoexecutora_sigla) IN ('true', 'false')) FILTER (WHERE instituicaoexecutora_sigla IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
UNION ALL
SELECT 'instituicaoexecutora_nome' AS column_name, CASE
    WHEN count(instituicaoexecutora_nome) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(instituicaoexecutora_nome, '-?[0-9]+') AND TRY_CAST(instituicaoexecutora_nome AS BIGINT) IS NOT NULL) FILTER (WHERE instituicaoexecutora_nome IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(instituicaoexecutora_nome, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(instituicaoexecutora_nome AS DOUBLE) IS NOT NULL) FILTER (WHERE instituicaoexecutora_nome IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(instituicaoexecutora_nome, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(instituicaoexecutora_nome AS DATE) IS NOT NULL) FILTER (WHERE instituicaoexecutora_nome IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(instituicaoexecutora_nome, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(instituicaoexecutora_nome, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE instituicaoexecutora_nome IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(instituicaoexecutora_nome) IN ('true', 'false')) FILTER (WHERE instituicaoexecutora_nome IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
UNION ALL
SELECT 'programa' AS column_name, CASE
    WHEN count(programa) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(programa, '-?[0-9]+') AND TRY_CAST(programa AS BIGINT) IS NOT NULL) FILTER (WHERE programa IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(programa, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(programa AS DOUBLE) IS NOT NULL) FILTER (WHERE programa IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(programa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(programa AS DATE) IS NOT NULL) FILTER (WHERE programa IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(programa, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(programa, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE programa IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(programa) IN ('true', 'false')) FILTER (WHERE programa IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
UNION ALL
SELECT 'idbolsa' AS column_name, CASE
    WHEN count(idbolsa) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(idbolsa, '-?[0-9]+') AND TRY_CAST(idbolsa AS BIGINT) IS NOT NULL) FILTER (WHERE idbolsa IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(idbolsa, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(idbolsa AS DOUBLE) IS NOT NULL) FILTER (WHERE idbolsa IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(idbolsa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(idbolsa AS DATE) IS NOT NULL) FILTER (WHERE idbolsa IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(idbolsa, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(idbolsa, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE idbolsa IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(idbolsa) IN ('true', 'false')) FILTER (WHERE idbolsa IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
UNION ALL
SELECT 'bolsista' AS column_name, CASE
    WHEN count(bolsista) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(bolsista, '-?[0-9]+') AND TRY_CAST(bolsista AS BIGINT) IS NOT NULL) FILTER (WHERE bolsista IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(bolsista, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(bolsista AS DOUBLE) IS NOT NULL) FILTER (WHERE bolsista IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(bolsista, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(bolsista AS DATE) IS NOT NULL) FILTER (WHERE bolsista IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(bolsista, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(bolsista, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE bolsista IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(bolsista) IN ('true', 'false')) FILTER (WHERE bolsista IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
UNION ALL
SELECT 'valortotalprevisto' AS column_name, CASE
    WHEN count(valortotalprevisto) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(valortotalprevisto, '-?[0-9]+') AND TRY_CAST(valortotalprevisto AS BIGINT) IS NOT NULL) FILTER (WHERE valortotalprevisto IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(valortotalprevisto, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(valortotalprevisto AS DOUBLE) IS NOT NULL) FILTER (WHERE valortotalprevisto IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(valortotalprevisto, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(valortotalprevisto AS DATE) IS NOT NULL) FILTER (WHERE valortotalprevisto IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(valortotalprevisto, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(valortotalprevisto, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE valortotalprevisto IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(valortotalprevisto) IN ('true', 'false')) FILTER (WHERE valortotalprevisto IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
UNION ALL
SELECT 'datadisponibilizacao' AS column_name, CASE
    WHEN count(datadisponibilizacao) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(datadisponibilizacao, '-?[0-9]+') AND TRY_CAST(datadisponibilizacao AS BIGINT) IS NOT NULL) FILTER (WHERE datadisponibilizacao IS NOT NULL) THEN 'integer'
    WHEN bool_and(regexp_full_match(datadisponibilizacao, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(datadisponibilizacao AS DOUBLE) IS NOT NULL) FILTER (WHERE datadisponibilizacao IS NOT NULL) THEN 'number'
    WHEN bool_and(regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(datadisponibilizacao AS DATE) IS NOT NULL) FILTER (WHERE datadisponibilizacao IS NOT NULL) THEN 'date'
    WHEN bool_and(regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(datadisponibilizacao, 'T', ' ') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE datadisponibilizacao IS NOT NULL) THEN 'timestamp'
    WHEN bool_and(lower(datadisponibilizacao) IN ('true', 'false')) FILTER (WHERE datadisponibilizacao IS NOT NULL) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM award_bronze
