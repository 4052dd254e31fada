SELECT id_registro, count(*) AS copies, count(DISTINCT recibido) AS receipts, min(recibido) AS first_recibido,
  max(recibido) AS last_recibido, count(DISTINCT lote) AS batches
FROM screenings GROUP BY id_registro HAVING count(*) >= 2
