-- Silver rows before and after each update that the merge applies, without ids that keep their one row as it was.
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
checked AS (
  SELECT *,
    ano IS NOT NULL AND NOT coalesce(regexp_full_match(ano, '-?[0-9]+') AND TRY_CAST(ano AS INTEGER) IS NOT NULL, false) AS bad_ano,
    valortotalprevisto IS NOT NULL AND NOT coalesce(regexp_full_match(valortotalprevisto, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND TRY_CAST(valortotalprevisto AS DOUBLE) IS NOT NULL, false) AS bad_amount,
    datadisponibilizacao IS NOT NULL AND NOT coalesce(regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(datadisponibilizacao AS DATE) IS NOT NULL, false) AS bad_date
  FROM (SELECT DISTINCT * FROM award_updates)
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_id DESC) AS rn
    FROM checked WHERE _id IS NOT NULL AND NOT (bad_ano OR bad_amount OR bad_date)
  ) WHERE rn = 1
),
after_rows AS (
  SELECT update_id, _id AS id, TRY_CAST(ano AS INTEGER) AS ano, instituicaoexecutora_sigla, instituicaoexecutora_nome, programa,
         idbolsa AS id_bolsa, bolsista, TRY_CAST(valortotalprevisto AS DOUBLE) AS valortotalprevisto,
         TRY_CAST(datadisponibilizacao AS DATE) AS data_disponibilizacao
  FROM latest
),
before_rows AS (SELECT a.update_id, s.* FROM silver s JOIN after_rows a ON s.id = a.id),
unchanged AS (
  SELECT id FROM (SELECT * FROM before_rows INTERSECT SELECT * FROM after_rows)
  WHERE id IN (SELECT id FROM before_rows GROUP BY id HAVING count(*) = 1)
)
SELECT update_id, side, * EXCLUDE (update_id, side)
FROM (SELECT 'before' AS side, * FROM before_rows UNION ALL SELECT 'after', * FROM after_rows)
WHERE id NOT IN (SELECT id FROM unchanged)
