-- First and last award date and the days between them, both counted.
WITH dates AS (
  SELECT CASE WHEN regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(datadisponibilizacao AS DATE) END AS d
  FROM award_bronze
)
SELECT min(d) AS first_date, max(d) AS last_date, CAST(max(d) - min(d) + 1 AS INTEGER) AS days FROM dates
