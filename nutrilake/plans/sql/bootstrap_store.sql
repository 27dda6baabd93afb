SELECT tabla, clave, archivo_id, fila
FROM (
    SELECT archivo_id, batch_seq, fila,
           unnest(['ninos', 'centros_salud', 'parroquias', 'cantones', 'provincias', 'intervalos', 'niveles',
                   'mediciones']) AS tabla,
           unnest([nino_id, centro_id, parroquia_id, canton_id, provincia_id, idintervalo, idnivel,
                   concat_ws('|', nino_id, atemed_cie10, fecha_nacimiento)]) AS clave
    FROM ${loadable_visits}
)
WHERE clave IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tabla, clave
                           ORDER BY batch_seq DESC, IF(tabla = 'centros_salud', fila, -fila)) = 1
