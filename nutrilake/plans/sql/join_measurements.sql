SELECT m._id AS medicion_id, nino_id, fecha, peso, talla, diagnostico_id, edad_meses, imc_z, centro_id,
       provincias._id AS provincia_id, provincias.nombre AS nombre_provincia,
       cantones._id AS canton_id, cantones.nombre AS nombre_canton,
       parroquias._id AS parroquia_id, parroquias.nombre AS nombre_parroquia,
       sexo, fecha_nacimiento AS fecha_nacimiento_nino,
       intervalos._id AS idintervalo, intervalos.nombre AS nombre_intervalo_edad,
       niveles._id AS idnivel, simbolo AS simbolo_nivel_desnutricion, descripcion AS descripcion_nivel_desnutricion
FROM ${measurements_with_child} m
LEFT JOIN parroquias ON parroquias._id = m.parroquia_id
LEFT JOIN cantones ON cantones._id = parroquias.canton_id
LEFT JOIN provincias ON provincias._id = cantones.provincia_id
LEFT JOIN intervalos ON intervalos._id = m.idintervalo
LEFT JOIN niveles ON niveles._id = m.idnivel
