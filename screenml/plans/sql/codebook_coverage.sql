WITH u AS (
  SELECT 'etnia' AS field, etnia AS raw_value, CAST(CAST(CASE WHEN etnia = 'Afrocolombiano' THEN 1 WHEN etnia = 'Blanco' THEN 2 WHEN etnia = 'Indigena' THEN 3 WHEN etnia = 'Mestizo' THEN 4 WHEN etnia IS NULL THEN NULL ELSE 5 END AS BIGINT) AS INTEGER) AS code, 5 AS dflt FROM screenings WHERE (etnia IS NOT NULL AND etnia <> '')
  UNION ALL SELECT 'zona' AS field, zona AS raw_value, CAST(CAST(CASE WHEN zona = 'Rural' THEN 1 WHEN zona = 'Urbana' THEN 2 WHEN zona IS NULL THEN NULL ELSE 3 END AS BIGINT) AS INTEGER) AS code, 3 AS dflt FROM screenings WHERE (zona IS NOT NULL AND zona <> '')
  UNION ALL SELECT 'fumador' AS field, fumador AS raw_value, CAST(CAST(CASE WHEN fumador = 'Si' THEN 1 WHEN fumador = 'No' THEN 2 WHEN fumador IS NULL THEN NULL ELSE 3 END AS BIGINT) AS INTEGER) AS code, 3 AS dflt FROM screenings WHERE (fumador IS NOT NULL AND fumador <> '')
  UNION ALL SELECT 'diabetes' AS field, diabetes AS raw_value, CAST(CAST(CASE WHEN diabetes = 'Si' THEN 1 WHEN diabetes = 'No' THEN 2 WHEN diabetes IS NULL THEN NULL ELSE 3 END AS BIGINT) AS INTEGER) AS code, 3 AS dflt FROM screenings WHERE (diabetes IS NOT NULL AND diabetes <> '')
  UNION ALL SELECT 'has' AS field, has AS raw_value, CAST(CAST(CASE WHEN has = 'Si' THEN 1 WHEN has = 'No' THEN 2 WHEN has IS NULL THEN NULL ELSE 3 END AS BIGINT) AS INTEGER) AS code, 3 AS dflt FROM screenings WHERE (has IS NOT NULL AND has <> '')
  UNION ALL SELECT 'htadm' AS field, htadm AS raw_value, CAST(CAST(CASE WHEN htadm = 'Si' THEN 1 WHEN htadm = 'No' THEN 2 WHEN htadm IS NULL THEN NULL ELSE 3 END AS BIGINT) AS INTEGER) AS code, 3 AS dflt FROM screenings WHERE (htadm IS NOT NULL AND htadm <> '')
  UNION ALL SELECT 'enf_coronaria' AS field, enf_coronaria AS raw_value, CAST(CAST(CASE WHEN enf_coronaria = 'Si' THEN 1 WHEN enf_coronaria = 'No' THEN 2 WHEN enf_coronaria IS NULL THEN NULL ELSE 3 END AS BIGINT) AS INTEGER) AS code, 3 AS dflt FROM screenings WHERE (enf_coronaria IS NOT NULL AND enf_coronaria <> '')
  UNION ALL SELECT 'rcv_global' AS field, rcv_global AS raw_value, CAST(CAST(CASE WHEN rcv_global = 'ALTO' THEN 1 WHEN rcv_global = 'INTERMEDIO' THEN 2 WHEN rcv_global = 'LATENTE' THEN 3 WHEN rcv_global = 'MUY ALTO' THEN 4 WHEN rcv_global IS NULL THEN NULL ELSE 5 END AS BIGINT) AS INTEGER) AS code, 5 AS dflt FROM screenings WHERE (rcv_global IS NOT NULL AND rcv_global <> '')
  UNION ALL SELECT 'estado_irc' AS field, estado_irc AS raw_value, CAST(CAST(CASE WHEN estado_irc = 'ERC LEVE' THEN 1 WHEN estado_irc = 'ERC MODERADA' THEN 2 WHEN estado_irc = 'ERC SEVERA' THEN 3 WHEN estado_irc = 'NORMAL' THEN 4 WHEN estado_irc = 'RIÑON TERMINAL' THEN 5 WHEN estado_irc IS NULL THEN NULL ELSE 6 END AS BIGINT) AS INTEGER) AS code, 6 AS dflt FROM screenings WHERE (estado_irc IS NOT NULL AND estado_irc <> '')
)
SELECT field, raw_value, code, count(*) AS rows, code = dflt AS catch_all FROM u GROUP BY field, raw_value, code, dflt
