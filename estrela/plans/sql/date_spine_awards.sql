-- Every day from the first to the last award date.
WITH dates AS (
  SELECT CASE WHEN regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(datadisponibilizacao AS DATE) END AS d
  FROM award_bronze
),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM dates)
SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS data FROM bounds WHERE lo IS NOT NULL
