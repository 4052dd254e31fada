SELECT id_registro, edad AS EDAD, genero AS GENERO, etnia AS ETNIA, glicemia AS GLICEMIA, perimetro_abdominal AS PERIMETRO_ABDOMINAL, rcv_global AS RCV_GLOBAL, imc AS IMC, diabetes AS DIABETES
FROM screenings
WHERE (edad IS NOT NULL AND edad <> '') AND (genero IS NOT NULL AND genero <> '') AND (etnia IS NOT NULL AND etnia <> '') AND (glicemia IS NOT NULL AND glicemia <> '') AND (perimetro_abdominal IS NOT NULL AND perimetro_abdominal <> '') AND (rcv_global IS NOT NULL AND rcv_global <> '') AND (imc IS NOT NULL AND imc <> '') AND (diabetes IS NOT NULL AND diabetes <> '')
