-- The seven objects the layer schemas hold after a build: kind and column count of each.
SELECT * FROM (VALUES
  ('bronze', 'bolsas_de_cotas_concedidas', 'table', 9),
  ('raw', 'raw_bolsas_concedidas', 'view', 9),
  ('silver', 'silver_bolsas_concedidas', 'table', 9),
  ('gold', 'fato_bolsa', 'table', 5),
  ('gold', 'bolsistas', 'table', 2),
  ('gold', 'instituicoes', 'table', 4),
  ('gold', 'calendario', 'table', 13)
) AS t(layer, table_name, kind, column_count)
