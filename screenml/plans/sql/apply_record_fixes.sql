WITH fx AS (SELECT DISTINCT * FROM record_fixes),
valid AS (SELECT * FROM fx WHERE posicion BETWEEN 0 AND 44 AND posicion <> 1 AND id_registro IN (SELECT id_registro FROM screenings)),
win AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id_registro, posicion ORDER BY corregido DESC, fix_id DESC) = 1)
SELECT CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 0) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 0) ELSE s.edad END AS edad,
  s.id_registro,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 2) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 2) ELSE s.genero END AS genero,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 3) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 3) ELSE s.etnia END AS etnia,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 4) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 4) ELSE s.zona END AS zona,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 5) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 5) ELSE s.sede END AS sede,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 6) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 6) ELSE s.fecha_consulta END AS fecha_consulta,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 7) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 7) ELSE s.escolaridad END AS escolaridad,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 8) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 8) ELSE s.id_paciente END AS id_paciente,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 9) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 9) ELSE s.regimen END AS regimen,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 10) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 10) ELSE s.fumador END AS fumador,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 11) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 11) ELSE s.diabetes END AS diabetes,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 12) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 12) ELSE s.has END AS has,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 13) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 13) ELSE s.htadm END AS htadm,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 14) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 14) ELSE s.glicemia END AS glicemia,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 15) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 15) ELSE s.hba1c END AS hba1c,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 16) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 16) ELSE s.enf_coronaria END AS enf_coronaria,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 17) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 17) ELSE s.t_sistolica END AS t_sistolica,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 18) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 18) ELSE s.t_diastolica END AS t_diastolica,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 19) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 19) ELSE s.frec_cardiaca END AS frec_cardiaca,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 20) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 20) ELSE s.colesterol_total END AS colesterol_total,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 21) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 21) ELSE s.hdl END AS hdl,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 22) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 22) ELSE s.trigliceridos END AS trigliceridos,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 23) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 23) ELSE s.ldl END AS ldl,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 24) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 24) ELSE s.tfg END AS tfg,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 25) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 25) ELSE s.rcv_global END AS rcv_global,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 26) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 26) ELSE s.puntaje_riesgo END AS puntaje_riesgo,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 27) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 27) ELSE s.cod_profesional END AS cod_profesional,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 28) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 28) ELSE s.programa END AS programa,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 29) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 29) ELSE s.glicemia_ayuno END AS glicemia_ayuno,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 30) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 30) ELSE s.hemoglobina END AS hemoglobina,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 31) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 31) ELSE s.perimetro_abdominal END AS perimetro_abdominal,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 32) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 32) ELSE s.presion_media END AS presion_media,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 33) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 33) ELSE s.peso END AS peso,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 34) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 34) ELSE s.talla END AS talla,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 35) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 35) ELSE s.imc END AS imc,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 36) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 36) ELSE s.clasif_imc END AS clasif_imc,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 37) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 37) ELSE s.creatinina END AS creatinina,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 38) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 38) ELSE s.albumina END AS albumina,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 39) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 39) ELSE s.microalbuminuria END AS microalbuminuria,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 40) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 40) ELSE s.relacion_alb_creat END AS relacion_alb_creat,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 41) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 41) ELSE s.estadio_tfg END AS estadio_tfg,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 42) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 42) ELSE s.estado_irc END AS estado_irc,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 43) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 43) ELSE s.observaciones END AS observaciones,
  CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 44) THEN (SELECT w.valor FROM win w WHERE w.id_registro = s.id_registro AND w.posicion = 44) ELSE s.farmacos_antihipertensivos END AS farmacos_antihipertensivos,
  s.lote, s.recibido
FROM screenings s
