-- The visits that reach the store, with their place in the load order and their surrogate ids.
SELECT *, row_number() OVER (ORDER BY batch_seq, fila) AS turn,
       '00' || upper(intervalo_edad[:3]) AS idintervalo, '00' || upper(nivel[:3]) AS idnivel
FROM ${clean_visits}
WHERE quarantine IS NULL
