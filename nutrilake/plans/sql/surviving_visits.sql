-- The cleaned visits before the median fill.
SELECT archivo_id, fila, batch_seq, sexo,
       * EXCLUDE (archivo_id, fila, batch_seq, sexo, pcte_ide, pcte_fec_nac, atemed_fecha, reason),
       reason AS quarantine
FROM ${accounted_visits}
WHERE reason IS NULL OR reason IN ('null_age_band', 'null_centre', 'null_parish')
