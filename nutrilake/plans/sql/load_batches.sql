WITH applied AS (
    SELECT archivo_id, quarantine,
           row_number() OVER (PARTITION BY quarantine, nino_id, atemed_cie10, fecha_nacimiento
                              ORDER BY batch_seq, fila) = 1
           AND NOT EXISTS (
               SELECT 1 FROM mediciones m
               WHERE m.nino_id = v.nino_id AND m.diagnostico_id = v.atemed_cie10 AND m.fecha = v.fecha_nacimiento
           ) AS is_new
    FROM ${clean_visits} v
)
SELECT archivo_id, ruta, batch_seq, status, rows_read, count(quarantine) AS quarantined,
       count(*) FILTER (quarantine IS NULL AND is_new) AS inserted,
       count(*) FILTER (quarantine IS NULL AND NOT is_new) AS updated
FROM ${validate_batches} LEFT JOIN applied USING (archivo_id)
GROUP BY ALL
