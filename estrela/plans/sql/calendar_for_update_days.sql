-- Calendar attributes of each distinct day on which award updates arrived.
WITH days AS (SELECT DISTINCT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS d FROM award_updates)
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
FROM days
