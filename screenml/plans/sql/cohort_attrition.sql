WITH f AS (SELECT *, ((edad IS NOT NULL AND edad <> '') AND (genero IS NOT NULL AND genero <> '') AND (etnia IS NOT NULL AND etnia <> '') AND (glicemia IS NOT NULL AND glicemia <> '') AND (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (rcv_global IS NOT NULL AND rcv_global <> '') AND (imc IS NOT NULL AND imc <> '') AND (diabetes IS NOT NULL AND diabetes <> '')) AS core_ok, ((edad IS NOT NULL AND edad <> '') AND (genero IS NOT NULL AND genero <> '') AND (etnia IS NOT NULL AND etnia <> '') AND (zona IS NOT NULL AND zona <> '') AND (escolaridad IS NOT NULL AND escolaridad <> '') AND (fumador IS NOT NULL AND fumador <> '') AND (diabetes IS NOT NULL AND diabetes <> '') AND (has IS NOT NULL AND has <> '') AND (htadm IS NOT NULL AND htadm <> '') AND (glicemia IS NOT NULL AND glicemia <> '') AND (enf_coronaria IS NOT NULL AND enf_coronaria <> '') AND (t_sistolica IS NOT NULL AND t_sistolica <> '') AND (t_diastolica IS NOT NULL AND t_diastolica <> '') AND (colesterol_total IS NOT NULL AND colesterol_total <> '') AND (trigliceridos IS NOT NULL AND trigliceridos <> '') AND (rcv_global IS NOT NULL AND rcv_global <> '') AND (glicemia_ayuno IS NOT NULL AND glicemia_ayuno <> '') AND (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (peso IS NOT NULL AND peso <> '') AND (talla IS NOT NULL AND talla <> '') AND (imc IS NOT NULL AND imc <> '') AND (creatinina IS NOT NULL AND creatinina <> '') AND (microalbuminuria IS NOT NULL AND microalbuminuria <> '') AND (estado_irc IS NOT NULL AND estado_irc <> '') AND (farmacos_antihipertensivos IS NOT NULL AND farmacos_antihipertensivos <> '')) AS full_ok,
  coalesce((CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END) IS NULL, TRUE) AS core_bad, coalesce((CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(escolaridad), '[+-]?[0-9]+') THEN TRY_CAST(trim(escolaridad) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(t_sistolica), '[+-]?[0-9]+') THEN TRY_CAST(trim(t_sistolica) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(t_diastolica), '[+-]?[0-9]+') THEN TRY_CAST(trim(t_diastolica) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(colesterol_total), '[+-]?[0-9]+') THEN TRY_CAST(trim(colesterol_total) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(trigliceridos), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(trigliceridos) AS DOUBLE)) THEN TRY_CAST(trim(trigliceridos) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(glicemia_ayuno), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia_ayuno) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(peso), '[+-]?[0-9]+') THEN TRY_CAST(trim(peso) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(talla), '[+-]?[0-9]+') THEN TRY_CAST(trim(talla) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(creatinina), '[+-]?[0-9]+') THEN TRY_CAST(trim(creatinina) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(microalbuminuria), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(microalbuminuria) AS DOUBLE)) THEN TRY_CAST(trim(microalbuminuria) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(farmacos_antihipertensivos), '[+-]?[0-9]+') THEN TRY_CAST(trim(farmacos_antihipertensivos) AS BIGINT) END) IS NULL, TRUE) AS full_bad FROM screenings),
a AS (SELECT count(*) AS raw, count(DISTINCT id_registro) AS distinct_records,
  count(*) FILTER (WHERE diabetes IS NOT NULL AND diabetes <> '') AS label_present,
  count(*) FILTER (WHERE core_ok) AS core_complete, count(*) FILTER (WHERE core_ok AND core_bad) AS core_quarantined,
  count(*) FILTER (WHERE core_ok AND NOT core_bad) AS core_cohort, count(*) FILTER (WHERE full_ok) AS full_complete,
  count(*) FILTER (WHERE full_ok AND full_bad) AS full_quarantined, count(*) FILTER (WHERE full_ok AND NOT full_bad) AS full_cohort FROM f)
SELECT step, CAST(rows AS BIGINT) AS rows FROM a UNPIVOT (rows FOR step IN (raw, distinct_records, label_present, core_complete,
  core_quarantined, core_cohort, full_complete, full_quarantined, full_cohort))
