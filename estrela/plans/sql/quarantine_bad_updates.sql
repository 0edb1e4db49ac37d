-- Distinct updates with a value that does not cast, and the first failing column.
WITH checked AS (
  SELECT *,
    ano IS NOT NULL AND NOT coalesce(regexp_full_match(ano, '-?[0-9]+') AND TRY_CAST(ano AS INTEGER) IS NOT NULL, false) AS bad_ano,
    valortotalprevisto IS NOT NULL AND NOT coalesce(regexp_full_match(valortotalprevisto, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND TRY_CAST(valortotalprevisto AS DOUBLE) IS NOT NULL, false) AS bad_amount,
    datadisponibilizacao IS NOT NULL AND NOT coalesce(regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(datadisponibilizacao AS DATE) IS NOT NULL, false) AS bad_date
  FROM (SELECT DISTINCT * FROM award_updates)
)
SELECT update_id, _id,
       CASE WHEN bad_ano THEN 'ano' WHEN bad_amount THEN 'valortotalprevisto' ELSE 'datadisponibilizacao' END AS reason,
       CASE WHEN bad_ano THEN ano WHEN bad_amount THEN valortotalprevisto ELSE datadisponibilizacao END AS value
FROM checked WHERE bad_ano OR bad_amount OR bad_date
