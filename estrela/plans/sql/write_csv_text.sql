-- One row: the awards slug and the rows written to its CSV.
SELECT 'bolsas-de-cotas-concedidas' AS slug, count(*) AS rows FROM award_bronze
