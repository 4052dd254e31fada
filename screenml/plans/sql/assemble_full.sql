WITH cohort_typed AS (
  SELECT id_registro,
    CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END AS EDAD,
    CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END AS GENERO,
    CAST(CASE WHEN etnia = 'Afrocolombiano' THEN 1 WHEN etnia = 'Blanco' THEN 2 WHEN etnia = 'Indigena' THEN 3 WHEN etnia = 'Mestizo' THEN 4 WHEN etnia IS NULL THEN NULL ELSE 5 END AS BIGINT) AS ETNIA,
    CAST(CASE WHEN zona = 'Rural' THEN 1 WHEN zona = 'Urbana' THEN 2 WHEN zona IS NULL THEN NULL ELSE 3 END AS BIGINT) AS ZONA,
    CASE WHEN regexp_full_match(trim(escolaridad), '[+-]?[0-9]+') THEN TRY_CAST(trim(escolaridad) AS BIGINT) END AS ESCOLARIDAD,
    CAST(CASE WHEN fumador = 'Si' THEN 1 WHEN fumador = 'No' THEN 2 WHEN fumador IS NULL THEN NULL ELSE 3 END AS BIGINT) AS FUMADOR,
    CAST(CASE WHEN diabetes = 'Si' THEN 1 WHEN diabetes = 'No' THEN 2 WHEN diabetes IS NULL THEN NULL ELSE 3 END AS BIGINT) AS DIABETES,
    CAST(CASE WHEN has = 'Si' THEN 1 WHEN has = 'No' THEN 2 WHEN has IS NULL THEN NULL ELSE 3 END AS BIGINT) AS HAS,
    CAST(CASE WHEN htadm = 'Si' THEN 1 WHEN htadm = 'No' THEN 2 WHEN htadm IS NULL THEN NULL ELSE 3 END AS BIGINT) AS HTADM,
    CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END AS GLICEMIA,
    CAST(CASE WHEN enf_coronaria = 'Si' THEN 1 WHEN enf_coronaria = 'No' THEN 2 WHEN enf_coronaria IS NULL THEN NULL ELSE 3 END AS BIGINT) AS ENF_CORONARIA,
    CASE WHEN regexp_full_match(trim(t_sistolica), '[+-]?[0-9]+') THEN TRY_CAST(trim(t_sistolica) AS BIGINT) END AS T_SISTOLICA,
    CASE WHEN regexp_full_match(trim(t_diastolica), '[+-]?[0-9]+') THEN TRY_CAST(trim(t_diastolica) AS BIGINT) END AS T_DIASTOLICA,
    CASE WHEN regexp_full_match(trim(colesterol_total), '[+-]?[0-9]+') THEN TRY_CAST(trim(colesterol_total) AS BIGINT) END AS COLESTEROL_TOTAL,
    CASE WHEN regexp_full_match(trim(trigliceridos), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(trigliceridos) AS DOUBLE)) THEN TRY_CAST(trim(trigliceridos) AS DOUBLE) END AS TRIGLICERIDOS,
    CAST(CASE WHEN rcv_global = 'ALTO' THEN 1 WHEN rcv_global = 'INTERMEDIO' THEN 2 WHEN rcv_global = 'LATENTE' THEN 3 WHEN rcv_global = 'MUY ALTO' THEN 4 WHEN rcv_global IS NULL THEN NULL ELSE 5 END AS BIGINT) AS RCV_GLOBAL,
    CASE WHEN regexp_full_match(trim(glicemia_ayuno), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia_ayuno) AS BIGINT) END AS GLICEMIA_AYUNO,
    CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END AS PERIMETRO_ABDOMINAL,
    CASE WHEN regexp_full_match(trim(peso), '[+-]?[0-9]+') THEN TRY_CAST(trim(peso) AS BIGINT) END AS PESO,
    CASE WHEN regexp_full_match(trim(talla), '[+-]?[0-9]+') THEN TRY_CAST(trim(talla) AS BIGINT) END AS TALLA,
    CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END AS IMC,
    CASE WHEN regexp_full_match(trim(creatinina), '[+-]?[0-9]+') THEN TRY_CAST(trim(creatinina) AS BIGINT) END AS CREATININA,
    CASE WHEN regexp_full_match(trim(microalbuminuria), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(microalbuminuria) AS DOUBLE)) THEN TRY_CAST(trim(microalbuminuria) AS DOUBLE) END AS MICROALBUMINURIA,
    CAST(CASE WHEN estado_irc = 'ERC LEVE' THEN 1 WHEN estado_irc = 'ERC MODERADA' THEN 2 WHEN estado_irc = 'ERC SEVERA' THEN 3 WHEN estado_irc = 'NORMAL' THEN 4 WHEN estado_irc = 'RIÑON TERMINAL' THEN 5 WHEN estado_irc IS NULL THEN NULL ELSE 6 END AS BIGINT) AS ESTADO_IRC,
    CASE WHEN regexp_full_match(trim(farmacos_antihipertensivos), '[+-]?[0-9]+') THEN TRY_CAST(trim(farmacos_antihipertensivos) AS BIGINT) END AS FARMACOS_ANTIHIPERTENSIVOS
  FROM screenings
  WHERE (edad IS NOT NULL AND edad <> '') AND (genero IS NOT NULL AND genero <> '') AND (etnia IS NOT NULL AND etnia <> '') AND (zona IS NOT NULL AND zona <> '') AND (escolaridad IS NOT NULL AND escolaridad <> '') AND (fumador IS NOT NULL AND fumador <> '') AND (diabetes IS NOT NULL AND diabetes <> '') AND (has IS NOT NULL AND has <> '') AND (htadm IS NOT NULL AND htadm <> '') AND (glicemia IS NOT NULL AND glicemia <> '') AND (enf_coronaria IS NOT NULL AND enf_coronaria <> '') AND (t_sistolica IS NOT NULL AND t_sistolica <> '') AND (t_diastolica IS NOT NULL AND t_diastolica <> '') AND (colesterol_total IS NOT NULL AND colesterol_total <> '') AND (trigliceridos IS NOT NULL AND trigliceridos <> '') AND (rcv_global IS NOT NULL AND rcv_global <> '') AND (glicemia_ayuno IS NOT NULL AND glicemia_ayuno <> '') AND (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (peso IS NOT NULL AND peso <> '') AND (talla IS NOT NULL AND talla <> '') AND (imc IS NOT NULL AND imc <> '') AND (creatinina IS NOT NULL AND creatinina <> '') AND (microalbuminuria IS NOT NULL AND microalbuminuria <> '') AND (estado_irc IS NOT NULL AND estado_irc <> '') AND (farmacos_antihipertensivos IS NOT NULL AND farmacos_antihipertensivos <> '') AND TRUE
),
cohort AS (
  SELECT * FROM cohort_typed WHERE EDAD IS NOT NULL AND GENERO IS NOT NULL AND ESCOLARIDAD IS NOT NULL AND GLICEMIA IS NOT NULL AND T_SISTOLICA IS NOT NULL AND T_DIASTOLICA IS NOT NULL AND COLESTEROL_TOTAL IS NOT NULL AND TRIGLICERIDOS IS NOT NULL AND GLICEMIA_AYUNO IS NOT NULL AND PERIMETRO_ABDOMINAL IS NOT NULL AND PESO IS NOT NULL AND TALLA IS NOT NULL AND IMC IS NOT NULL AND CREATININA IS NOT NULL AND MICROALBUMINURIA IS NOT NULL AND FARMACOS_ANTIHIPERTENSIVOS IS NOT NULL
)
SELECT id_registro, DIABETES, [CAST(EDAD AS DOUBLE), CAST(GENERO AS DOUBLE), CAST(ETNIA AS DOUBLE), CAST(ZONA AS DOUBLE), CAST(ESCOLARIDAD AS DOUBLE), CAST(FUMADOR AS DOUBLE), CAST(HAS AS DOUBLE), CAST(HTADM AS DOUBLE), CAST(GLICEMIA AS DOUBLE), CAST(ENF_CORONARIA AS DOUBLE), CAST(T_SISTOLICA AS DOUBLE), CAST(T_DIASTOLICA AS DOUBLE), CAST(COLESTEROL_TOTAL AS DOUBLE), CAST(TRIGLICERIDOS AS DOUBLE), CAST(RCV_GLOBAL AS DOUBLE), CAST(GLICEMIA_AYUNO AS DOUBLE), CAST(PERIMETRO_ABDOMINAL AS DOUBLE), CAST(PESO AS DOUBLE), CAST(TALLA AS DOUBLE), CAST(IMC AS DOUBLE), CAST(CREATININA AS DOUBLE), CAST(MICROALBUMINURIA AS DOUBLE), CAST(ESTADO_IRC AS DOUBLE), CAST(FARMACOS_ANTIHIPERTENSIVOS AS DOUBLE)] AS features FROM cohort
