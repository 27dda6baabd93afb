SELECT idnivel, parroquia_id, centro_id, sexo, idintervalo, intervalo_edad_grupo, total_ninos_unicos,
       place::INTEGER AS posicion, entry.*
FROM ${listed_measurements}
