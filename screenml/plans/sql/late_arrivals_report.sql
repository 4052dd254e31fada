WITH v AS (SELECT CASE WHEN sede IS NULL OR sede = '' THEN NULL ELSE upper(trim(sede)) END AS site, CASE WHEN regexp_full_match(trim(fecha_consulta), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(fecha_consulta), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(fecha_consulta), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(try_strptime(trim(fecha_consulta), '%d/%m/%Y') AS DATE) END AS vd, recibido FROM screenings)
SELECT site, CAST(date_trunc('month', vd) AS DATE) AS visit_month, count(*) AS rows,
  count(*) FILTER (WHERE recibido > CAST(vd AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 30 DAY) AS late_rows,
  CAST(max(floor(epoch_us(recibido) / 86400000000.0 - epoch_us(CAST(vd AS TIMESTAMP)) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM v WHERE vd IS NOT NULL GROUP BY 1, 2
