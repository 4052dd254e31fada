WITH fx AS (SELECT DISTINCT * FROM record_fixes),
g AS (SELECT id_registro, posicion, count(DISTINCT fix_id) AS fixes, count(DISTINCT valor) + max(CAST(valor IS NULL AS INTEGER)) AS distinct_values,
  max(corregido) AS latest FROM fx GROUP BY id_registro, posicion HAVING count(DISTINCT fix_id) >= 2),
w AS (SELECT * FROM fx QUALIFY row_number() OVER (PARTITION BY id_registro, posicion ORDER BY corregido DESC, fix_id DESC) = 1)
SELECT g.id_registro, g.posicion, g.fixes, CAST(g.distinct_values AS BIGINT) AS distinct_values, g.latest,
  (SELECT count(*) FROM fx WHERE fx.id_registro = g.id_registro AND fx.posicion = g.posicion AND fx.corregido = g.latest) AS tied_at_latest,
  w.fix_id AS winning_fix_id, w.valor AS winning_valor
FROM g JOIN w USING (id_registro, posicion)
