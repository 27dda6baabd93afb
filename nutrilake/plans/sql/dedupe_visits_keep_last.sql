SELECT archivo_id, fila, pcte_ide, pcte_fec_nac, pcte_peso, pcte_talla, atemed_cie10, count(*) OVER repeats AS copies
FROM atenciones
WINDOW repeats AS (PARTITION BY archivo_id, pcte_ide, pcte_fec_nac)
QUALIFY fila = max(fila) OVER repeats
