WITH sides AS (
    SELECT 'old' AS side, * FROM ${group_measurements}
    UNION ALL
    SELECT 'new', * FROM ${load_and_group}
),
compared AS (
    SELECT idnivel, parroquia_id, centro_id, sexo, idintervalo, intervalo_edad_grupo,
           count(DISTINCT (simbolo_nivel_desnutricion, descripcion_nivel_desnutricion, provincia_id,
                           nombre_provincia, canton_id, nombre_canton, nombre_parroquia, nombre_intervalo_edad,
                           [(e.nino_id, e.fecha, e.diagnostico_id) FOR e IN mediciones_detalle])) AS variants,
           list(flatten([[e.peso, e.talla, e.edad_meses, e.imc_z] FOR e IN mediciones_detalle])) AS numbers,
           coalesce(max(len(mediciones_detalle)) FILTER (side = 'old'), 0) AS old_mediciones,
           coalesce(max(len(mediciones_detalle)) FILTER (side = 'new'), 0) AS new_mediciones,
           coalesce(max(total_ninos_unicos) FILTER (side = 'old'), 0) AS old_ninos,
           coalesce(max(total_ninos_unicos) FILTER (side = 'new'), 0) AS new_ninos
    FROM sides
    GROUP BY idnivel, parroquia_id, centro_id, sexo, idintervalo, intervalo_edad_grupo
)
SELECT idnivel, parroquia_id, centro_id, sexo, idintervalo, intervalo_edad_grupo,
       CASE WHEN old_mediciones = 0 THEN 'added'
            WHEN new_mediciones = 0 THEN 'removed'
            WHEN variants > 1 OR list_bool_or([coalesce(pair[1] != pair[2] AND abs(pair[1] - pair[2]) > 1e-9,
                                                        pair[1] IS DISTINCT FROM pair[2])
                                               FOR pair IN list_zip(numbers[1], numbers[2])]) THEN 'changed'
       END AS outcome,
       old_mediciones, new_mediciones, old_ninos, new_ninos
FROM compared
WHERE outcome IS NOT NULL
