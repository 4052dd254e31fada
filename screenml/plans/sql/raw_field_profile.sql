SELECT 0 AS position, 'edad' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE edad IS NULL) AS nulls, count(*) FILTER (WHERE edad = '') AS empties, count(*) FILTER (WHERE edad <> '' AND trim(edad) = '') AS blanks, count(DISTINCT edad) AS distinct_values, count(*) FILTER (WHERE (edad IS NOT NULL AND edad <> '') AND (CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 1 AS position, 'id_registro' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE id_registro IS NULL) AS nulls, count(*) FILTER (WHERE id_registro = '') AS empties, count(*) FILTER (WHERE id_registro <> '' AND trim(id_registro) = '') AS blanks, count(DISTINCT id_registro) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 2 AS position, 'genero' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE genero IS NULL) AS nulls, count(*) FILTER (WHERE genero = '') AS empties, count(*) FILTER (WHERE genero <> '' AND trim(genero) = '') AS blanks, count(DISTINCT genero) AS distinct_values, count(*) FILTER (WHERE (genero IS NOT NULL AND genero <> '') AND (CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 3 AS position, 'etnia' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE etnia IS NULL) AS nulls, count(*) FILTER (WHERE etnia = '') AS empties, count(*) FILTER (WHERE etnia <> '' AND trim(etnia) = '') AS blanks, count(DISTINCT etnia) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (etnia IS NOT NULL AND etnia <> '') AND etnia NOT IN ('Afrocolombiano', 'Blanco', 'Indigena', 'Mestizo')) AS catch_all FROM screenings
UNION ALL SELECT 4 AS position, 'zona' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE zona IS NULL) AS nulls, count(*) FILTER (WHERE zona = '') AS empties, count(*) FILTER (WHERE zona <> '' AND trim(zona) = '') AS blanks, count(DISTINCT zona) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (zona IS NOT NULL AND zona <> '') AND zona NOT IN ('Rural', 'Urbana')) AS catch_all FROM screenings
UNION ALL SELECT 5 AS position, 'sede' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE sede IS NULL) AS nulls, count(*) FILTER (WHERE sede = '') AS empties, count(*) FILTER (WHERE sede <> '' AND trim(sede) = '') AS blanks, count(DISTINCT sede) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 6 AS position, 'fecha_consulta' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE fecha_consulta IS NULL) AS nulls, count(*) FILTER (WHERE fecha_consulta = '') AS empties, count(*) FILTER (WHERE fecha_consulta <> '' AND trim(fecha_consulta) = '') AS blanks, count(DISTINCT fecha_consulta) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 7 AS position, 'escolaridad' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE escolaridad IS NULL) AS nulls, count(*) FILTER (WHERE escolaridad = '') AS empties, count(*) FILTER (WHERE escolaridad <> '' AND trim(escolaridad) = '') AS blanks, count(DISTINCT escolaridad) AS distinct_values, count(*) FILTER (WHERE (escolaridad IS NOT NULL AND escolaridad <> '') AND (CASE WHEN regexp_full_match(trim(escolaridad), '[+-]?[0-9]+') THEN TRY_CAST(trim(escolaridad) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 8 AS position, 'id_paciente' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE id_paciente IS NULL) AS nulls, count(*) FILTER (WHERE id_paciente = '') AS empties, count(*) FILTER (WHERE id_paciente <> '' AND trim(id_paciente) = '') AS blanks, count(DISTINCT id_paciente) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 9 AS position, 'regimen' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE regimen IS NULL) AS nulls, count(*) FILTER (WHERE regimen = '') AS empties, count(*) FILTER (WHERE regimen <> '' AND trim(regimen) = '') AS blanks, count(DISTINCT regimen) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 10 AS position, 'fumador' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE fumador IS NULL) AS nulls, count(*) FILTER (WHERE fumador = '') AS empties, count(*) FILTER (WHERE fumador <> '' AND trim(fumador) = '') AS blanks, count(DISTINCT fumador) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (fumador IS NOT NULL AND fumador <> '') AND fumador NOT IN ('Si', 'No')) AS catch_all FROM screenings
UNION ALL SELECT 11 AS position, 'diabetes' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE diabetes IS NULL) AS nulls, count(*) FILTER (WHERE diabetes = '') AS empties, count(*) FILTER (WHERE diabetes <> '' AND trim(diabetes) = '') AS blanks, count(DISTINCT diabetes) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (diabetes IS NOT NULL AND diabetes <> '') AND diabetes NOT IN ('Si', 'No')) AS catch_all FROM screenings
UNION ALL SELECT 12 AS position, 'has' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE has IS NULL) AS nulls, count(*) FILTER (WHERE has = '') AS empties, count(*) FILTER (WHERE has <> '' AND trim(has) = '') AS blanks, count(DISTINCT has) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (has IS NOT NULL AND has <> '') AND has NOT IN ('Si', 'No')) AS catch_all FROM screenings
UNION ALL SELECT 13 AS position, 'htadm' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE htadm IS NULL) AS nulls, count(*) FILTER (WHERE htadm = '') AS empties, count(*) FILTER (WHERE htadm <> '' AND trim(htadm) = '') AS blanks, count(DISTINCT htadm) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (htadm IS NOT NULL AND htadm <> '') AND htadm NOT IN ('Si', 'No')) AS catch_all FROM screenings
UNION ALL SELECT 14 AS position, 'glicemia' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE glicemia IS NULL) AS nulls, count(*) FILTER (WHERE glicemia = '') AS empties, count(*) FILTER (WHERE glicemia <> '' AND trim(glicemia) = '') AS blanks, count(DISTINCT glicemia) AS distinct_values, count(*) FILTER (WHERE (glicemia IS NOT NULL AND glicemia <> '') AND (CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 15 AS position, 'hba1c' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE hba1c IS NULL) AS nulls, count(*) FILTER (WHERE hba1c = '') AS empties, count(*) FILTER (WHERE hba1c <> '' AND trim(hba1c) = '') AS blanks, count(DISTINCT hba1c) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 16 AS position, 'enf_coronaria' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE enf_coronaria IS NULL) AS nulls, count(*) FILTER (WHERE enf_coronaria = '') AS empties, count(*) FILTER (WHERE enf_coronaria <> '' AND trim(enf_coronaria) = '') AS blanks, count(DISTINCT enf_coronaria) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (enf_coronaria IS NOT NULL AND enf_coronaria <> '') AND enf_coronaria NOT IN ('Si', 'No')) AS catch_all FROM screenings
UNION ALL SELECT 17 AS position, 't_sistolica' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE t_sistolica IS NULL) AS nulls, count(*) FILTER (WHERE t_sistolica = '') AS empties, count(*) FILTER (WHERE t_sistolica <> '' AND trim(t_sistolica) = '') AS blanks, count(DISTINCT t_sistolica) AS distinct_values, count(*) FILTER (WHERE (t_sistolica IS NOT NULL AND t_sistolica <> '') AND (CASE WHEN regexp_full_match(trim(t_sistolica), '[+-]?[0-9]+') THEN TRY_CAST(trim(t_sistolica) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 18 AS position, 't_diastolica' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE t_diastolica IS NULL) AS nulls, count(*) FILTER (WHERE t_diastolica = '') AS empties, count(*) FILTER (WHERE t_diastolica <> '' AND trim(t_diastolica) = '') AS blanks, count(DISTINCT t_diastolica) AS distinct_values, count(*) FILTER (WHERE (t_diastolica IS NOT NULL AND t_diastolica <> '') AND (CASE WHEN regexp_full_match(trim(t_diastolica), '[+-]?[0-9]+') THEN TRY_CAST(trim(t_diastolica) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 19 AS position, 'frec_cardiaca' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE frec_cardiaca IS NULL) AS nulls, count(*) FILTER (WHERE frec_cardiaca = '') AS empties, count(*) FILTER (WHERE frec_cardiaca <> '' AND trim(frec_cardiaca) = '') AS blanks, count(DISTINCT frec_cardiaca) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 20 AS position, 'colesterol_total' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE colesterol_total IS NULL) AS nulls, count(*) FILTER (WHERE colesterol_total = '') AS empties, count(*) FILTER (WHERE colesterol_total <> '' AND trim(colesterol_total) = '') AS blanks, count(DISTINCT colesterol_total) AS distinct_values, count(*) FILTER (WHERE (colesterol_total IS NOT NULL AND colesterol_total <> '') AND (CASE WHEN regexp_full_match(trim(colesterol_total), '[+-]?[0-9]+') THEN TRY_CAST(trim(colesterol_total) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 21 AS position, 'hdl' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE hdl IS NULL) AS nulls, count(*) FILTER (WHERE hdl = '') AS empties, count(*) FILTER (WHERE hdl <> '' AND trim(hdl) = '') AS blanks, count(DISTINCT hdl) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 22 AS position, 'trigliceridos' AS field, 'decimal' AS kind, count(*) AS rows, count(*) FILTER (WHERE trigliceridos IS NULL) AS nulls, count(*) FILTER (WHERE trigliceridos = '') AS empties, count(*) FILTER (WHERE trigliceridos <> '' AND trim(trigliceridos) = '') AS blanks, count(DISTINCT trigliceridos) AS distinct_values, count(*) FILTER (WHERE (trigliceridos IS NOT NULL AND trigliceridos <> '') AND (CASE WHEN regexp_full_match(trim(trigliceridos), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(trigliceridos) AS DOUBLE)) THEN TRY_CAST(trim(trigliceridos) AS DOUBLE) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 23 AS position, 'ldl' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE ldl IS NULL) AS nulls, count(*) FILTER (WHERE ldl = '') AS empties, count(*) FILTER (WHERE ldl <> '' AND trim(ldl) = '') AS blanks, count(DISTINCT ldl) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 24 AS position, 'tfg' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE tfg IS NULL) AS nulls, count(*) FILTER (WHERE tfg = '') AS empties, count(*) FILTER (WHERE tfg <> '' AND trim(tfg) = '') AS blanks, count(DISTINCT tfg) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 25 AS position, 'rcv_global' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE rcv_global IS NULL) AS nulls, count(*) FILTER (WHERE rcv_global = '') AS empties, count(*) FILTER (WHERE rcv_global <> '' AND trim(rcv_global) = '') AS blanks, count(DISTINCT rcv_global) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (rcv_global IS NOT NULL AND rcv_global <> '') AND rcv_global NOT IN ('ALTO', 'INTERMEDIO', 'LATENTE', 'MUY ALTO')) AS catch_all FROM screenings
UNION ALL SELECT 26 AS position, 'puntaje_riesgo' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE puntaje_riesgo IS NULL) AS nulls, count(*) FILTER (WHERE puntaje_riesgo = '') AS empties, count(*) FILTER (WHERE puntaje_riesgo <> '' AND trim(puntaje_riesgo) = '') AS blanks, count(DISTINCT puntaje_riesgo) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 27 AS position, 'cod_profesional' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE cod_profesional IS NULL) AS nulls, count(*) FILTER (WHERE cod_profesional = '') AS empties, count(*) FILTER (WHERE cod_profesional <> '' AND trim(cod_profesional) = '') AS blanks, count(DISTINCT cod_profesional) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 28 AS position, 'programa' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE programa IS NULL) AS nulls, count(*) FILTER (WHERE programa = '') AS empties, count(*) FILTER (WHERE programa <> '' AND trim(programa) = '') AS blanks, count(DISTINCT programa) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 29 AS position, 'glicemia_ayuno' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE glicemia_ayuno IS NULL) AS nulls, count(*) FILTER (WHERE glicemia_ayuno = '') AS empties, count(*) FILTER (WHERE glicemia_ayuno <> '' AND trim(glicemia_ayuno) = '') AS blanks, count(DISTINCT glicemia_ayuno) AS distinct_values, count(*) FILTER (WHERE (glicemia_ayuno IS NOT NULL AND glicemia_ayuno <> '') AND (CASE WHEN regexp_full_match(trim(glicemia_ayuno), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia_ayuno) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 30 AS position, 'hemoglobina' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE hemoglobina IS NULL) AS nulls, count(*) FILTER (WHERE hemoglobina = '') AS empties, count(*) FILTER (WHERE hemoglobina <> '' AND trim(hemoglobina) = '') AS blanks, count(DISTINCT hemoglobina) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 31 AS position, 'perimetro_abdominal' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE perimetro_abdominal IS NULL) AS nulls, count(*) FILTER (WHERE perimetro_abdominal = '') AS empties, count(*) FILTER (WHERE perimetro_abdominal <> '' AND trim(perimetro_abdominal) = '') AS blanks, count(DISTINCT perimetro_abdominal) AS distinct_values, count(*) FILTER (WHERE (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 32 AS position, 'presion_media' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE presion_media IS NULL) AS nulls, count(*) FILTER (WHERE presion_media = '') AS empties, count(*) FILTER (WHERE presion_media <> '' AND trim(presion_media) = '') AS blanks, count(DISTINCT presion_media) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 33 AS position, 'peso' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE peso IS NULL) AS nulls, count(*) FILTER (WHERE peso = '') AS empties, count(*) FILTER (WHERE peso <> '' AND trim(peso) = '') AS blanks, count(DISTINCT peso) AS distinct_values, count(*) FILTER (WHERE (peso IS NOT NULL AND peso <> '') AND (CASE WHEN regexp_full_match(trim(peso), '[+-]?[0-9]+') THEN TRY_CAST(trim(peso) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 34 AS position, 'talla' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE talla IS NULL) AS nulls, count(*) FILTER (WHERE talla = '') AS empties, count(*) FILTER (WHERE talla <> '' AND trim(talla) = '') AS blanks, count(DISTINCT talla) AS distinct_values, count(*) FILTER (WHERE (talla IS NOT NULL AND talla <> '') AND (CASE WHEN regexp_full_match(trim(talla), '[+-]?[0-9]+') THEN TRY_CAST(trim(talla) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 35 AS position, 'imc' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE imc IS NULL) AS nulls, count(*) FILTER (WHERE imc = '') AS empties, count(*) FILTER (WHERE imc <> '' AND trim(imc) = '') AS blanks, count(DISTINCT imc) AS distinct_values, count(*) FILTER (WHERE (imc IS NOT NULL AND imc <> '') AND (CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 36 AS position, 'clasif_imc' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE clasif_imc IS NULL) AS nulls, count(*) FILTER (WHERE clasif_imc = '') AS empties, count(*) FILTER (WHERE clasif_imc <> '' AND trim(clasif_imc) = '') AS blanks, count(DISTINCT clasif_imc) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 37 AS position, 'creatinina' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE creatinina IS NULL) AS nulls, count(*) FILTER (WHERE creatinina = '') AS empties, count(*) FILTER (WHERE creatinina <> '' AND trim(creatinina) = '') AS blanks, count(DISTINCT creatinina) AS distinct_values, count(*) FILTER (WHERE (creatinina IS NOT NULL AND creatinina <> '') AND (CASE WHEN regexp_full_match(trim(creatinina), '[+-]?[0-9]+') THEN TRY_CAST(trim(creatinina) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 38 AS position, 'albumina' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE albumina IS NULL) AS nulls, count(*) FILTER (WHERE albumina = '') AS empties, count(*) FILTER (WHERE albumina <> '' AND trim(albumina) = '') AS blanks, count(DISTINCT albumina) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 39 AS position, 'microalbuminuria' AS field, 'decimal' AS kind, count(*) AS rows, count(*) FILTER (WHERE microalbuminuria IS NULL) AS nulls, count(*) FILTER (WHERE microalbuminuria = '') AS empties, count(*) FILTER (WHERE microalbuminuria <> '' AND trim(microalbuminuria) = '') AS blanks, count(DISTINCT microalbuminuria) AS distinct_values, count(*) FILTER (WHERE (microalbuminuria IS NOT NULL AND microalbuminuria <> '') AND (CASE WHEN regexp_full_match(trim(microalbuminuria), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(microalbuminuria) AS DOUBLE)) THEN TRY_CAST(trim(microalbuminuria) AS DOUBLE) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 40 AS position, 'relacion_alb_creat' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE relacion_alb_creat IS NULL) AS nulls, count(*) FILTER (WHERE relacion_alb_creat = '') AS empties, count(*) FILTER (WHERE relacion_alb_creat <> '' AND trim(relacion_alb_creat) = '') AS blanks, count(DISTINCT relacion_alb_creat) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 41 AS position, 'estadio_tfg' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE estadio_tfg IS NULL) AS nulls, count(*) FILTER (WHERE estadio_tfg = '') AS empties, count(*) FILTER (WHERE estadio_tfg <> '' AND trim(estadio_tfg) = '') AS blanks, count(DISTINCT estadio_tfg) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 42 AS position, 'estado_irc' AS field, 'code' AS kind, count(*) AS rows, count(*) FILTER (WHERE estado_irc IS NULL) AS nulls, count(*) FILTER (WHERE estado_irc = '') AS empties, count(*) FILTER (WHERE estado_irc <> '' AND trim(estado_irc) = '') AS blanks, count(DISTINCT estado_irc) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, count(*) FILTER (WHERE (estado_irc IS NOT NULL AND estado_irc <> '') AND estado_irc NOT IN ('ERC LEVE', 'ERC MODERADA', 'ERC SEVERA', 'NORMAL', 'RIÑON TERMINAL')) AS catch_all FROM screenings
UNION ALL SELECT 43 AS position, 'observaciones' AS field, 'text' AS kind, count(*) AS rows, count(*) FILTER (WHERE observaciones IS NULL) AS nulls, count(*) FILTER (WHERE observaciones = '') AS empties, count(*) FILTER (WHERE observaciones <> '' AND trim(observaciones) = '') AS blanks, count(DISTINCT observaciones) AS distinct_values, CAST(NULL AS BIGINT) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
UNION ALL SELECT 44 AS position, 'farmacos_antihipertensivos' AS field, 'integer' AS kind, count(*) AS rows, count(*) FILTER (WHERE farmacos_antihipertensivos IS NULL) AS nulls, count(*) FILTER (WHERE farmacos_antihipertensivos = '') AS empties, count(*) FILTER (WHERE farmacos_antihipertensivos <> '' AND trim(farmacos_antihipertensivos) = '') AS blanks, count(DISTINCT farmacos_antihipertensivos) AS distinct_values, count(*) FILTER (WHERE (farmacos_antihipertensivos IS NOT NULL AND farmacos_antihipertensivos <> '') AND (CASE WHEN regexp_full_match(trim(farmacos_antihipertensivos), '[+-]?[0-9]+') THEN TRY_CAST(trim(farmacos_antihipertensivos) AS BIGINT) END) IS NULL) AS malformed, CAST(NULL AS BIGINT) AS catch_all FROM screenings
