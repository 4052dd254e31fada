WITH v AS (SELECT CASE WHEN sede IS NULL OR sede = '' THEN NULL ELSE upper(trim(sede)) END AS site,
  CAST(recibido AT TIME ZONE 'UTC' AS DATE) AS day, id_registro, recibido, CASE WHEN regexp_full_match(trim(fecha_consulta), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(fecha_consulta), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(fecha_consulta), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(try_strptime(trim(fecha_consulta), '%d/%m/%Y') AS DATE) END AS vd FROM screenings)
SELECT site, day, count(*) AS rows, count(DISTINCT id_registro) AS records,
  count(*) FILTER (WHERE vd IS NOT NULL AND recibido > CAST(vd AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 30 DAY) AS late_rows
FROM v GROUP BY site, day
