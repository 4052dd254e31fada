SELECT id_registro, edad AS EDAD, genero AS GENERO, etnia AS ETNIA, zona AS ZONA, escolaridad AS ESCOLARIDAD, fumador AS FUMADOR, diabetes AS DIABETES, has AS HAS, htadm AS HTADM, glicemia AS GLICEMIA, enf_coronaria AS ENF_CORONARIA, t_sistolica AS T_SISTOLICA, t_diastolica AS T_DIASTOLICA, colesterol_total AS COLESTEROL_TOTAL, trigliceridos AS TRIGLICERIDOS, rcv_global AS RCV_GLOBAL, glicemia_ayuno AS GLICEMIA_AYUNO, perimetro_abdominal AS PERIMETRO_ABDOMINAL, peso AS PESO, talla AS TALLA, imc AS IMC, creatinina AS CREATININA, microalbuminuria AS MICROALBUMINURIA, estado_irc AS ESTADO_IRC, farmacos_antihipertensivos AS FARMACOS_ANTIHIPERTENSIVOS
FROM screenings
