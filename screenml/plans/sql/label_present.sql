SELECT id_registro, diabetes AS DIABETES
FROM screenings
WHERE diabetes IS NOT NULL AND diabetes <> ''
