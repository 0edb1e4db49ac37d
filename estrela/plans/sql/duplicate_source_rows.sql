-- Source row ids seen more than once, with their distinct versions; null ids as one row.
SELECT _id, count(*) AS occurrences,
       count(DISTINCT (_id, ano, instituicaoexecutora_sigla, instituicaoexecutora_nome, programa, idbolsa, bolsista,
                       valortotalprevisto, datadisponibilizacao)) AS versions
FROM award_bronze GROUP BY _id HAVING _id IS NULL OR count(*) > 1
