WITH accepted AS (SELECT archivo_id, recibido::DATE AS day FROM archivos JOIN ${validate_batches} USING (archivo_id)
                  WHERE status = 'ok'),
withdrawn AS (SELECT archivo_id FROM accepted QUALIFY max(day) OVER () - day <= 90),
others AS (FROM archivos ANTI JOIN withdrawn USING (archivo_id)),
-- The remaining files take the name of the catalogue, and are then loaded like it.
winners AS (WITH archivos AS (FROM others) SELECT * FROM ${bootstrap_store}),
given AS (
    SELECT 'mediciones' AS tabla, nino_id || '|' || diagnostico_id || '|' || fecha AS clave, peso, talla
    FROM ${stored_measurements}
    QUALIFY _id = min(_id) OVER (PARTITION BY nino_id, diagnostico_id, fecha)
    UNION ALL SELECT 'ninos', _id, NULL, NULL FROM ninos
    UNION ALL SELECT 'centros_salud', _id, NULL, NULL FROM centros_salud
    UNION ALL SELECT 'parroquias', _id, NULL, NULL FROM parroquias
    UNION ALL SELECT 'cantones', _id, NULL, NULL FROM cantones
    UNION ALL SELECT 'provincias', _id, NULL, NULL FROM provincias
    UNION ALL SELECT 'intervalos', _id, NULL, NULL FROM intervalos
    UNION ALL SELECT 'niveles', _id, NULL, NULL FROM niveles
)
SELECT old.tabla, old.clave, old.archivo_id AS withdrawn_id,
       CASE WHEN w.clave IS NOT NULL THEN 'rewritten' WHEN g.clave IS NOT NULL THEN 'restored' ELSE 'removed' END
           AS outcome,
       w.archivo_id, w.fila, coalesce(v.peso, g.peso) AS peso, coalesce(v.talla, g.talla) AS talla
FROM ${bootstrap_store} old
JOIN withdrawn ON withdrawn.archivo_id = old.archivo_id
LEFT JOIN winners w ON w.tabla = old.tabla AND w.clave = old.clave
LEFT JOIN given g ON g.tabla = old.tabla AND g.clave = old.clave
LEFT JOIN (SELECT 'mediciones' AS tabla, * FROM ${parse_visit_fields}) v
    ON v.tabla = w.tabla AND v.archivo_id = w.archivo_id AND v.fila = w.fila
