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
  FROM (SELECT * FROM screenings QUALIFY row_number() OVER (PARTITION BY id_registro ORDER BY recibido) = 1)
  WHERE (edad IS NOT NULL AND edad <> '') AND (genero IS NOT NULL AND genero <> '') AND (etnia IS NOT NULL AND etnia <> '') AND (glicemia IS NOT NULL AND glicemia <> '') AND (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (rcv_global IS NOT NULL AND rcv_global <> '') AND (imc IS NOT NULL AND imc <> '') AND (diabetes IS NOT NULL AND diabetes <> '') AND TRUE
),
cohort AS (
  SELECT * FROM cohort_typed WHERE EDAD IS NOT NULL AND GENERO IS NOT NULL AND GLICEMIA IS NOT NULL AND PERIMETRO_ABDOMINAL IS NOT NULL AND IMC IS NOT NULL
),
v AS (SELECT id_paciente, id_registro, sede, DIABETES, CASE WHEN regexp_full_match(trim(fecha_consulta), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(fecha_consulta), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(fecha_consulta), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(try_strptime(trim(fecha_consulta), '%d/%m/%Y') AS DATE) END AS d FROM cohort),
people AS (
  SELECT id_paciente, min(d) FILTER (DIABETES = 2) AS entry, min(d) FILTER (DIABETES = 1) AS onset, max(d) AS last_seen,
    arg_min(struct_pack(s := upper(trim(sede))), (d, id_registro)) FILTER (DIABETES = 2) AS e
  FROM v WHERE d IS NOT NULL GROUP BY id_paciente),
times AS (
  SELECT c.sede, CAST(coalesce(onset, last_seen) - entry AS INTEGER) AS days, onset IS NOT NULL AS event
  FROM people LEFT JOIN care_sites c ON c.sede = e.s
  WHERE entry IS NOT NULL AND (onset IS NULL OR onset > entry)),
points AS (
  SELECT t.sede, t.days, count(*) FILTER (t.event) AS events,
    (SELECT count(*) FROM times u WHERE u.sede IS NOT DISTINCT FROM t.sede AND u.days >= t.days) AS at_risk
  FROM times t GROUP BY t.sede, t.days HAVING count(*) FILTER (t.event) > 0)
SELECT sede, days, at_risk, events,
  (SELECT product(1 - q.events / q.at_risk) FROM points q WHERE q.sede IS NOT DISTINCT FROM p.sede AND q.days <= p.days) AS survival
FROM points p
