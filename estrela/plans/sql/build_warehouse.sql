-- Rows written per warehouse table when every layer is rebuilt from the landed awards.
WITH bronze AS (
  SELECT CASE WHEN _id IN ('', 'null') THEN NULL ELSE _id END AS id,
         CASE WHEN idbolsa IN ('', 'null') THEN NULL ELSE idbolsa END AS id_bolsa,
         CASE WHEN bolsista IN ('', 'null') THEN NULL ELSE bolsista END AS bolsista,
         CASE WHEN datadisponibilizacao IN ('', 'null') THEN NULL ELSE CAST(datadisponibilizacao AS DATE) END AS d
  FROM award_bronze
)
SELECT 'bronze' AS layer, 'bolsas_de_cotas_concedidas' AS table_name, count(*) AS rows FROM bronze
UNION ALL SELECT 'raw', 'raw_bolsas_concedidas', count(*) FROM bronze
UNION ALL SELECT 'silver', 'silver_bolsas_concedidas', count(*) FROM bronze
UNION ALL SELECT 'gold', 'bolsistas', count(DISTINCT id_bolsa) FROM bronze WHERE bolsista IS NOT NULL
UNION ALL SELECT 'gold', 'calendario', coalesce(CAST(max(d) - min(d) + 1 AS BIGINT), 0) FROM bronze
UNION ALL SELECT 'gold', 'fato_bolsa', count(*) FROM bronze
UNION ALL SELECT 'gold', 'instituicoes', count(DISTINCT id) FROM bronze
