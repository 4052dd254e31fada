SELECT id_registro, recibido, CASE WHEN (CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END) IS NULL THEN 'edad' WHEN (CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END) IS NULL THEN 'genero' WHEN (CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END) IS NULL THEN 'glicemia' WHEN (CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END) IS NULL THEN 'perimetro_abdominal' WHEN (CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END) IS NULL THEN 'imc' END AS bad_field, CASE WHEN (CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END) IS NULL THEN edad WHEN (CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END) IS NULL THEN genero WHEN (CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END) IS NULL THEN glicemia WHEN (CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END) IS NULL THEN perimetro_abdominal WHEN (CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END) IS NULL THEN imc END AS bad_value,
  CAST(CAST((CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END) IS NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END) IS NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END) IS NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END) IS NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END) IS NULL AS INTEGER) AS INTEGER) AS bad_fields
FROM screenings
WHERE (edad IS NOT NULL AND edad <> '') AND (genero IS NOT NULL AND genero <> '') AND (etnia IS NOT NULL AND etnia <> '') AND (glicemia IS NOT NULL AND glicemia <> '') AND (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (rcv_global IS NOT NULL AND rcv_global <> '') AND (imc IS NOT NULL AND imc <> '') AND (diabetes IS NOT NULL AND diabetes <> '')
  AND (CAST((CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END) IS NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END) IS NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END) IS NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END) IS NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END) IS NULL AS INTEGER)) > 0
