SELECT * EXCLUDE (mediciones_detalle), len(mediciones_detalle) AS n_mediciones FROM ${group_measurements}
