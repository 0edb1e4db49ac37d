-- Yearly totals of silver merged with only the updates received by the end of each month.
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
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)), INTERVAL 1 MONTH)) AS month
  FROM award_updates
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY month, _id ORDER BY update_id DESC) AS rn
    FROM checked JOIN months ON received_at < month + INTERVAL 1 MONTH WHERE _id IS NOT NULL AND NOT (bad_ano OR bad_amount OR bad_date)
  ) WHERE rn = 1
),
merged AS (
  SELECT month, ano, valortotalprevisto AS amount FROM silver, months
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.month = months.month AND l._id = silver.id)
  UNION ALL
  SELECT month, TRY_CAST(ano AS INTEGER), TRY_CAST(valortotalprevisto AS DOUBLE) FROM latest
)
SELECT strftime(month, '%Y-%m') AS known_in, ano, count(*) AS awards, coalesce(sum(amount), 0) AS total_amount
FROM merged GROUP BY ALL
