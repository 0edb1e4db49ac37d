-- Calendar dimension: every day between the first and last award date, with Portuguese labels.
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
bounds AS (SELECT min(data_disponibilizacao) AS lo, max(data_disponibilizacao) AS hi FROM silver),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds WHERE lo IS NOT NULL)
SELECT
  d AS data,
  CAST(day(d) AS INTEGER) AS dia,
  lpad(CAST(month(d) AS VARCHAR), 2, '0') AS numero_mes,
  ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][month(d)] AS nome_mes,
  CAST(year(d) AS INTEGER) AS ano,
  ['Domingo','Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado'][dayofweek(d) + 1] AS nome_dia_semana,
  CAST(weekofyear(d) AS INTEGER) AS semana_do_ano,
  'Bim ' || CAST((month(d) + 1) // 2 AS VARCHAR) || 'º' AS bimestre,
  'Tri ' || CAST(quarter(d) AS VARCHAR) || 'º' AS trimestre,
  'Sem ' || CAST((month(d) + 5) // 6 AS VARCHAR) || 'º' AS semestre,
  strftime(d, '%Y-%m-%d') AS data_formatada,
  strftime(d, '%Y-%m') AS ano_mes,
  strftime(d, '%Y-%m') AS chave_ano_mes
FROM spine
