WITH fx AS (SELECT DISTINCT * FROM record_fixes)
SELECT fix_id, id_registro, posicion, CASE WHEN posicion IS NULL OR posicion NOT BETWEEN 0 AND 44 OR posicion = 1 THEN 'bad_position' ELSE 'unknown_record' END AS reason
FROM fx WHERE posicion IS NULL OR posicion NOT BETWEEN 0 AND 44 OR posicion = 1 OR id_registro NOT IN (SELECT id_registro FROM screenings)
