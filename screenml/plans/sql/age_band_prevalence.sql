WITH cohort_typed AS (
  SELECT id_registro,
    CASE WHEN regexp_full_match(trim(edad), '[+-]?[0-9]+') THEN TRY_CAST(trim(edad) AS BIGINT) END AS EDAD,
    CASE WHEN regexp_full_match(trim(genero), '[+-]?[0-9]+') THEN TRY_CAST(trim(genero) AS BIGINT) END AS GENERO,
    CAST(CASE WHEN etnia = 'Afrocolombiano' THEN 1 WHEN etnia = 'Blanco' THEN 2 WHEN etnia = 'Indigena' THEN 3 WHEN etnia = 'Mestizo' THEN 4 WHEN etnia IS NULL THEN NULL ELSE 5 END AS BIGINT) AS ETNIA,
    CASE WHEN regexp_full_match(trim(glicemia), '[+-]?[0-9]+') THEN TRY_CAST(trim(glicemia) AS BIGINT) END AS GLICEMIA,
    CASE WHEN regexp_full_match(trim(perimetro_abdominal), '[+-]?[0-9]+') THEN TRY_CAST(trim(perimetro_abdominal) AS BIGINT) END AS PERIMETRO_ABDOMINAL,
    CAST(CASE WHEN rcv_global = 'ALTO' THEN 1 WHEN rcv_global = 'INTERMEDIO' THEN 2 WHEN rcv_global = 'LATENTE' THEN 3 WHEN rcv_global = 'MUY ALTO' THEN 4 WHEN rcv_global IS NULL THEN NULL ELSE 5 END AS BIGINT) AS RCV_GLOBAL,
    CASE WHEN regexp_full_match(trim(imc), '[+-]?[0-9]+') THEN TRY_CAST(trim(imc) AS BIGINT) END AS IMC,
    CAST(CASE WHEN diabetes = 'Si' THEN 1 WHEN diabetes = 'No' THEN 2 WHEN diabetes IS NULL THEN NULL ELSE 3 END AS BIGINT) AS DIABETES,
    id_paciente,
    sede,
    zona,
    fecha_consulta,
    recibido
  FROM screenings
  WHERE (edad IS NOT NULL AND edad <> '') AND (genero IS NOT NULL AND genero <> '') AND (etnia IS NOT NULL AND etnia <> '') AND (glicemia IS NOT NULL AND glicemia <> '') AND (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (rcv_global IS NOT NULL AND rcv_global <> '') AND (imc IS NOT NULL AND imc <> '') AND (diabetes IS NOT NULL AND diabetes <> '') AND TRUE
),
cohort AS (
  SELECT * FROM cohort_typed WHERE EDAD IS NOT NULL AND GENERO IS NOT NULL AND GLICEMIA IS NOT NULL AND PERIMETRO_ABDOMINAL IS NOT NULL AND IMC IS NOT NULL
),
recs AS (SELECT * FROM cohort QUALIFY row_number() OVER (PARTITION BY id_registro ORDER BY recibido) = 1)
SELECT CAST(floor(EDAD / 10) * 10 AS BIGINT) AS band, GENERO, count(*) AS records, count(*) FILTER (WHERE DIABETES = 1) AS yes,
  CASE WHEN count(*) FILTER (WHERE DIABETES IN (1, 2)) > 0 THEN count(*) FILTER (WHERE DIABETES = 1) / count(*) FILTER (WHERE DIABETES IN (1, 2)) END AS prevalence,
  avg(IMC) AS mean_imc
FROM recs GROUP BY 1, 2
