SELECT id_registro, edad AS EDAD, genero AS GENERO, etnia AS ETNIA, zona AS ZONA, escolaridad AS ESCOLARIDAD, fumador AS FUMADOR, diabetes AS DIABETES, has AS HAS, htadm AS HTADM, glicemia AS GLICEMIA, enf_coronaria AS ENF_CORONARIA, t_sistolica AS T_SISTOLICA, t_diastolica AS T_DIASTOLICA, colesterol_total AS COLESTEROL_TOTAL, trigliceridos AS TRIGLICERIDOS, rcv_global AS RCV_GLOBAL, glicemia_ayuno AS GLICEMIA_AYUNO, perimetro_abdominal AS PERIMETRO_ABDOMINAL, peso AS PESO, talla AS TALLA, imc AS IMC, creatinina AS CREATININA, microalbuminuria AS MICROALBUMINURIA, estado_irc AS ESTADO_IRC, farmacos_antihipertensivos AS FARMACOS_ANTIHIPERTENSIVOS
FROM screenings
WHERE (edad IS NOT NULL AND edad <> '') AND (genero IS NOT NULL AND genero <> '') AND (etnia IS NOT NULL AND etnia <> '') AND (zona IS NOT NULL AND zona <> '') AND (escolaridad IS NOT NULL AND escolaridad <> '') AND (fumador IS NOT NULL AND fumador <> '') AND (diabetes IS NOT NULL AND diabetes <> '') AND (has IS NOT NULL AND has <> '') AND (htadm IS NOT NULL AND htadm <> '') AND (glicemia IS NOT NULL AND glicemia <> '') AND (enf_coronaria IS NOT NULL AND enf_coronaria <> '') AND (t_sistolica IS NOT NULL AND t_sistolica <> '') AND (t_diastolica IS NOT NULL AND t_diastolica <> '') AND (colesterol_total IS NOT NULL AND colesterol_total <> '') AND (trigliceridos IS NOT NULL AND trigliceridos <> '') AND (rcv_global IS NOT NULL AND rcv_global <> '') AND (glicemia_ayuno IS NOT NULL AND glicemia_ayuno <> '') AND (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (peso IS NOT NULL AND peso <> '') AND (talla IS NOT NULL AND talla <> '') AND (imc IS NOT NULL AND imc <> '') AND (creatinina IS NOT NULL AND creatinina <> '') AND (microalbuminuria IS NOT NULL AND microalbuminuria <> '') AND (estado_irc IS NOT NULL AND estado_irc <> '') AND (farmacos_antihipertensivos IS NOT NULL AND farmacos_antihipertensivos <> '')
