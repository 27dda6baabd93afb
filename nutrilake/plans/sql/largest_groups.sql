SELECT (row_number() OVER (ORDER BY len(mediciones_detalle) DESC, idnivel, parroquia_id, centro_id, sexo,
                           idintervalo, intervalo_edad_grupo))::INTEGER AS posicion,
       idnivel, parroquia_id, centro_id, sexo, idintervalo, intervalo_edad_grupo,
       len(mediciones_detalle) AS n_mediciones, total_ninos_unicos, mediciones_detalle
FROM ${group_measurements}
QUALIFY posicion <= 3
