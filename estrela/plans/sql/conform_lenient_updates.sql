-- Updates typed like silver with values that do not cast as nulls, naming the failing columns.
WITH checked AS (
  SELECT *,
    ano IS NOT NULL AND NOT coalesce(regexp_full_match(ano, '-?[0-9]+') AND TRY_CAST(ano AS INTEGER) IS NOT NULL, false) AS bad_ano,
    valortotalprevisto IS NOT NULL AND NOT coalesce(regexp_full_match(valortotalprevisto, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND TRY_CAST(valortotalprevisto AS DOUBLE) IS NOT NULL, false) AS bad_amount,
    datadisponibilizacao IS NOT NULL AND NOT coalesce(regexp_full_match(datadisponibilizacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(datadisponibilizacao AS DATE) IS NOT NULL, false) AS bad_date
  FROM award_updates
)
SELECT update_id, received_at, _id AS id,
       CASE WHEN NOT bad_ano THEN TRY_CAST(ano AS INTEGER) END AS ano,
       instituicaoexecutora_sigla, instituicaoexecutora_nome, programa, idbolsa AS id_bolsa, bolsista,
       CASE WHEN NOT bad_amount THEN TRY_CAST(valortotalprevisto AS DOUBLE) END AS valortotalprevisto,
       CASE WHEN NOT bad_date THEN TRY_CAST(datadisponibilizacao AS DATE) END AS data_disponibilizacao,
       list_filter([CASE WHEN bad_ano THEN 'ano' END, CASE WHEN bad_amount THEN 'valortotalprevisto' END,
                    CASE WHEN bad_date THEN 'datadisponibilizacao' END], lambda x: x IS NOT NULL) AS bad_columns
FROM checked
