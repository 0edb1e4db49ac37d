-- Rows and planned total per month, months without rows included.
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
dated AS (SELECT * FROM silver WHERE data_disponibilizacao IS NOT NULL),
bounds AS (SELECT date_trunc('month', min(data_disponibilizacao)) AS lo, date_trunc('month', max(data_disponibilizacao)) AS hi FROM dated),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds WHERE lo IS NOT NULL),
monthly AS (SELECT CAST(date_trunc('month', data_disponibilizacao) AS DATE) AS m, count(*) AS awards,
                   sum(valortotalprevisto) AS total_amount FROM dated GROUP BY 1)
SELECT strftime(months.m, '%Y-%m') AS ano_mes, coalesce(awards, 0) AS awards, coalesce(total_amount, 0) AS total_amount
FROM months LEFT JOIN monthly USING (m)
