-- Every landed row with the first rule that keeps it out of the store, if any.
SELECT v.*, batch_seq,
       CASE WHEN status IS NULL THEN 'file_skipped'
            WHEN status != 'ok' THEN 'file_rejected'
            WHEN fila < max(fila) OVER (PARTITION BY archivo_id, pcte_ide, pcte_fec_nac) THEN 'duplicate'
            WHEN nino_id IS NULL OR fecha_nacimiento IS NULL THEN 'null_key'
            WHEN peso IS NULL OR talla IS NULL THEN 'null_measure'
            WHEN nivel = 'NO ESPECIFICADA' THEN 'unspecified_level'
            WHEN intervalo_edad IS NULL THEN 'null_age_band'
            WHEN centro_id IS NULL THEN 'null_centre'
            WHEN parroquia_id IS NULL THEN 'null_parish' END AS reason
FROM ${interpreted_visits} v LEFT JOIN ${validate_batches} USING (archivo_id)
