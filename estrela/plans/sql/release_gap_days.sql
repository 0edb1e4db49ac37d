-- Days inside the award date span with no award.
WITH dates AS (
  SELECT CASE WHEN regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(datadisponibilizacao AS DATE) END AS d
  FROM award_bronze
),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM dates),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds WHERE lo IS NOT NULL)
SELECT d AS data,
       ['Domingo','Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado'][dayofweek(d) + 1] AS nome_dia_semana
FROM spine WHERE d NOT IN (SELECT d FROM dates WHERE d IS NOT NULL)
