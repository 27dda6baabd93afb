-- Each measurement with its group, the group's totals and its place in the group's list.
SELECT idnivel, simbolo_nivel_desnutricion, descripcion_nivel_desnutricion, provincia_id, nombre_provincia,
       canton_id, nombre_canton, parroquia_id, nombre_parroquia, centro_id, sexo, idintervalo,
       nombre_intervalo_edad, intervalo_edad_grupo,
       count(DISTINCT nino_id) OVER own_group AS total_ninos_unicos,
       count(*) OVER own_group AS n_mediciones,
       row_number() OVER (own_group ORDER BY nino_id NULLS FIRST, fecha NULLS FIRST, peso NULLS FIRST,
                          talla NULLS FIRST, diagnostico_id NULLS FIRST, edad_meses NULLS FIRST,
                          imc_z NULLS FIRST) AS place,
       struct_pack(nino_id, fecha, peso, talla, diagnostico_id, edad_meses, imc_z) AS entry
FROM ${join_measurements}
JOIN (SELECT _id AS medicion_id, intervalo_edad_grupo FROM ${measurements_with_child}) USING (medicion_id)
WINDOW own_group AS (PARTITION BY idnivel, parroquia_id, centro_id, sexo, idintervalo, intervalo_edad_grupo)
