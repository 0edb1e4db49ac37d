-- Raw view: the landed award table unchanged.
SELECT _id, ano, instituicaoexecutora_sigla, instituicaoexecutora_nome, programa, idbolsa, bolsista,
       valortotalprevisto, datadisponibilizacao
FROM award_bronze
