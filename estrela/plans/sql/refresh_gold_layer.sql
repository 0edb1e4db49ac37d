-- Rows written per gold table when gold is rebuilt from silver.
WITH silver AS (
  SELECT _id AS id, idbolsa AS id_bolsa, bolsista, CAST(datadisponibilizacao AS DATE) AS d FROM award_bronze
)
SELECT 'bolsistas' AS table_name, count(DISTINCT id_bolsa) AS rows FROM silver WHERE bolsista IS NOT NULL AND bolsista <> ''
UNION ALL SELECT 'calendario', coalesce(CAST(max(d) - min(d) + 1 AS BIGINT), 0) FROM silver
UNION ALL SELECT 'fato_bolsa', count(*) FROM silver
UNION ALL SELECT 'instituicoes', count(DISTINCT id) FROM silver
