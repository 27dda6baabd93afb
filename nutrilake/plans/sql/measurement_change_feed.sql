SELECT stored_id,
       concat_ws(',',
           IF(o.parroquia_id IS DISTINCT FROM n.parroquia_id, 'parroquia_id', NULL),
           IF(o.centro_id IS DISTINCT FROM n.centro_id, 'centro_id', NULL),
           IF(o.edad_meses IS NOT DISTINCT FROM n.edad_meses OR abs(o.edad_meses - n.edad_meses) <= 1e-9,
              NULL, 'edad_meses'),
           IF(o.peso IS NOT DISTINCT FROM n.peso OR abs(o.peso - n.peso) <= 1e-9, NULL, 'peso'),
           IF(o.talla IS NOT DISTINCT FROM n.talla OR abs(o.talla - n.talla) <= 1e-9, NULL, 'talla'),
           IF(o.imc_z IS NOT DISTINCT FROM n.imc_z OR abs(o.imc_z - n.imc_z) <= 1e-9, NULL, 'imc_z')
       ) AS changed_fields,
       o.parroquia_id AS old_parroquia_id, n.parroquia_id AS new_parroquia_id,
       o.centro_id AS old_centro_id, n.centro_id AS new_centro_id,
       o.edad_meses AS old_edad_meses, n.edad_meses AS new_edad_meses,
       o.peso AS old_peso, n.peso AS new_peso,
       o.talla AS old_talla, n.talla AS new_talla,
       o.imc_z AS old_imc_z, n.imc_z AS new_imc_z
FROM ${stored_measurements} o JOIN ${upsert_measurements} n ON _id = stored_id
WHERE changed_fields != ''
