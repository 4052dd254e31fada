WITH u AS (
  SELECT 0 AS position, 'edad' AS field, edad AS v FROM screenings WHERE contains(edad, chr(65533))
  UNION ALL SELECT 1 AS position, 'id_registro' AS field, id_registro AS v FROM screenings WHERE contains(id_registro, chr(65533))
  UNION ALL SELECT 2 AS position, 'genero' AS field, genero AS v FROM screenings WHERE contains(genero, chr(65533))
  UNION ALL SELECT 3 AS position, 'etnia' AS field, etnia AS v FROM screenings WHERE contains(etnia, chr(65533))
  UNION ALL SELECT 4 AS position, 'zona' AS field, zona AS v FROM screenings WHERE contains(zona, chr(65533))
  UNION ALL SELECT 5 AS position, 'sede' AS field, sede AS v FROM screenings WHERE contains(sede, chr(65533))
  UNION ALL SELECT 6 AS position, 'fecha_consulta' AS field, fecha_consulta AS v FROM screenings WHERE contains(fecha_consulta, chr(65533))
  UNION ALL SELECT 7 AS position, 'escolaridad' AS field, escolaridad AS v FROM screenings WHERE contains(escolaridad, chr(65533))
  UNION ALL SELECT 8 AS position, 'id_paciente' AS field, id_paciente AS v FROM screenings WHERE contains(id_paciente, chr(65533))
  UNION ALL SELECT 9 AS position, 'regimen' AS field, regimen AS v FROM screenings WHERE contains(regimen, chr(65533))
  UNION ALL SELECT 10 AS position, 'fumador' AS field, fumador AS v FROM screenings WHERE contains(fumador, chr(65533))
  UNION ALL SELECT 11 AS position, 'diabetes' AS field, diabetes AS v FROM screenings WHERE contains(diabetes, chr(65533))
  UNION ALL SELECT 12 AS position, 'has' AS field, has AS v FROM screenings WHERE contains(has, chr(65533))
  UNION ALL SELECT 13 AS position, 'htadm' AS field, htadm AS v FROM screenings WHERE contains(htadm, chr(65533))
  UNION ALL SELECT 14 AS position, 'glicemia' AS field, glicemia AS v FROM screenings WHERE contains(glicemia, chr(65533))
  UNION ALL SELECT 15 AS position, 'hba1c' AS field, hba1c AS v FROM screenings WHERE contains(hba1c, chr(65533))
  UNION ALL SELECT 16 AS position, 'enf_coronaria' AS field, enf_coronaria AS v FROM screenings WHERE contains(enf_coronaria, chr(65533))
  UNION ALL SELECT 17 AS position, 't_sistolica' AS field, t_sistolica AS v FROM screenings WHERE contains(t_sistolica, chr(65533))
  UNION ALL SELECT 18 AS position, 't_diastolica' AS field, t_diastolica AS v FROM screenings WHERE contains(t_diastolica, chr(65533))
  UNION ALL SELECT 19 AS position, 'frec_cardiaca' AS field, frec_cardiaca AS v FROM screenings WHERE contains(frec_cardiaca, chr(65533))
  UNION ALL SELECT 20 AS position, 'colesterol_total' AS field, colesterol_total AS v FROM screenings WHERE contains(colesterol_total, chr(65533))
  UNION ALL SELECT 21 AS position, 'hdl' AS field, hdl AS v FROM screenings WHERE contains(hdl, chr(65533))
  UNION ALL SELECT 22 AS position, 'trigliceridos' AS field, trigliceridos AS v FROM screenings WHERE contains(trigliceridos, chr(65533))
  UNION ALL SELECT 23 AS position, 'ldl' AS field, ldl AS v FROM screenings WHERE contains(ldl, chr(65533))
  UNION ALL SELECT 24 AS position, 'tfg' AS field, tfg AS v FROM screenings WHERE contains(tfg, chr(65533))
  UNION ALL SELECT 25 AS position, 'rcv_global' AS field, rcv_global AS v FROM screenings WHERE contains(rcv_global, chr(65533))
  UNION ALL SELECT 26 AS position, 'puntaje_riesgo' AS field, puntaje_riesgo AS v FROM screenings WHERE contains(puntaje_riesgo, chr(65533))
  UNION ALL SELECT 27 AS position, 'cod_profesional' AS field, cod_profesional AS v FROM screenings WHERE contains(cod_profesional, chr(65533))
  UNION ALL SELECT 28 AS position, 'programa' AS field, programa AS v FROM screenings WHERE contains(programa, chr(65533))
  UNION ALL SELECT 29 AS position, 'glicemia_ayuno' AS field, glicemia_ayuno AS v FROM screenings WHERE contains(glicemia_ayuno, chr(65533))
  UNION ALL SELECT 30 AS position, 'hemoglobina' AS field, hemoglobina AS v FROM screenings WHERE contains(hemoglobina, chr(65533))
  UNION ALL SELECT 31 AS position, 'perimetro_abdominal' AS field, perimetro_abdominal AS v FROM screenings WHERE contains(perimetro_abdominal, chr(65533))
  UNION ALL SELECT 32 AS position, 'presion_media' AS field, presion_media AS v FROM screenings WHERE contains(presion_media, chr(65533))
  UNION ALL SELECT 33 AS position, 'peso' AS field, peso AS v FROM screenings WHERE contains(peso, chr(65533))
  UNION ALL SELECT 34 AS position, 'talla' AS field, talla AS v FROM screenings WHERE contains(talla, chr(65533))
  UNION ALL SELECT 35 AS position, 'imc' AS field, imc AS v FROM screenings WHERE contains(imc, chr(65533))
  UNION ALL SELECT 36 AS position, 'clasif_imc' AS field, clasif_imc AS v FROM screenings WHERE contains(clasif_imc, chr(65533))
  UNION ALL SELECT 37 AS position, 'creatinina' AS field, creatinina AS v FROM screenings WHERE contains(creatinina, chr(65533))
  UNION ALL SELECT 38 AS position, 'albumina' AS field, albumina AS v FROM screenings WHERE contains(albumina, chr(65533))
  UNION ALL SELECT 39 AS position, 'microalbuminuria' AS field, microalbuminuria AS v FROM screenings WHERE contains(microalbuminuria, chr(65533))
  UNION ALL SELECT 40 AS position, 'relacion_alb_creat' AS field, relacion_alb_creat AS v FROM screenings WHERE contains(relacion_alb_creat, chr(65533))
  UNION ALL SELECT 41 AS position, 'estadio_tfg' AS field, estadio_tfg AS v FROM screenings WHERE contains(estadio_tfg, chr(65533))
  UNION ALL SELECT 42 AS position, 'estado_irc' AS field, estado_irc AS v FROM screenings WHERE contains(estado_irc, chr(65533))
  UNION ALL SELECT 43 AS position, 'observaciones' AS field, observaciones AS v FROM screenings WHERE contains(observaciones, chr(65533))
  UNION ALL SELECT 44 AS position, 'farmacos_antihipertensivos' AS field, farmacos_antihipertensivos AS v FROM screenings WHERE contains(farmacos_antihipertensivos, chr(65533))
)
SELECT position, field, count(*) AS damaged_rows, count(DISTINCT v) AS damaged_values, min(v COLLATE "binary") AS example
FROM u GROUP BY position, field
