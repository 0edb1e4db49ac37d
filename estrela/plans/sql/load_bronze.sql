-- Bronze: exactly '' and 'null' become null, nothing else changes.
SELECT
  CASE WHEN _id IN ('', 'null') THEN NULL ELSE _id END AS _id,
  CASE WHEN ano IN ('', 'null') THEN NULL ELSE ano END AS ano,
  CASE WHEN instituicaoexecutora_sigla IN ('', 'null') THEN NULL ELSE instituicaoexecutora_sigla END AS instituicaoexecutora_sigla,
  CASE WHEN instituicaoexecutora_nome IN ('', 'null') THEN NULL ELSE instituicaoexecutora_nome END AS instituicaoexecutora_nome,
  CASE WHEN programa IN ('', 'null') THEN NULL ELSE programa END AS programa,
  CASE WHEN idbolsa IN ('', 'null') THEN NULL ELSE idbolsa END AS idbolsa,
  CASE WHEN bolsista IN ('', 'null') THEN NULL ELSE bolsista END AS bolsista,
  CASE WHEN valortotalprevisto IN ('', 'null') THEN NULL ELSE valortotalprevisto END AS valortotalprevisto,
  CASE WHEN datadisponibilizacao IN ('', 'null') THEN NULL ELSE datadisponibilizacao END AS datadisponibilizacao
FROM award_bronze
