SELECT edad, id_registro, genero, etnia, zona, sede, fecha_consulta, escolaridad, id_paciente, regimen, fumador, diabetes, has, htadm, glicemia, hba1c, enf_coronaria, t_sistolica, t_diastolica, frec_cardiaca, colesterol_total, hdl, trigliceridos, ldl, tfg, rcv_global, puntaje_riesgo, cod_profesional, programa, glicemia_ayuno, hemoglobina, perimetro_abdominal, presion_media, peso, talla, imc, clasif_imc, creatinina, albumina, microalbuminuria, relacion_alb_creat, estadio_tfg, estado_irc, observaciones, farmacos_antihipertensivos, lote, recibido
FROM screenings
QUALIFY row_number() OVER (PARTITION BY id_registro ORDER BY recibido, lote) = 1
