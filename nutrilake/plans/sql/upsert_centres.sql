WITH loaded AS (
    SELECT centro_id, ruc, ent_nom AS nombre, ent_sim_tip_est AS simbolo_tipo,
           ent_des_tip_est AS descripcion_tipo, parroquia_id
    FROM ${loadable_visits}
    QUALIFY row_number() OVER (PARTITION BY centro_id ORDER BY batch_seq DESC, fila) = 1
)
SELECT *, IF(centro_id IN (SELECT _id FROM centros_salud), 'updated', 'inserted') AS outcome FROM loaded
UNION ALL
SELECT _id, ruc, nombre, simbolo_tipo, descripcion_tipo, parroquia_id, 'kept'
FROM centros_salud ANTI JOIN loaded ON _id = centro_id
