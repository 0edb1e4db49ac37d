-- Rows written when silver is rebuilt from the raw view: one for each landed row.
SELECT 'silver_bolsas_concedidas' AS table_name, count(*) AS rows FROM award_bronze
