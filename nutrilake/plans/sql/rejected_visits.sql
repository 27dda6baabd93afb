SELECT archivo_id, fila, pcte_ide, reason FROM ${accounted_visits} WHERE reason IS NOT NULL
