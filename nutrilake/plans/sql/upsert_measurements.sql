WITH loaded AS (
    SELECT nino_id, atemed_cie10 AS diagnostico_id, fecha_nacimiento AS fecha,
           parroquia_id, centro_id, edad_meses, peso, talla, imc_z
    FROM ${loadable_visits}
    QUALIFY turn = max(turn) OVER (PARTITION BY nino_id, atemed_cie10, fecha_nacimiento)
),
targets AS (SELECT nino_id, diagnostico_id, fecha, min(_id) AS _id FROM mediciones GROUP BY ALL),
written AS (SELECT _id, loaded.* FROM loaded LEFT JOIN targets USING (nino_id, diagnostico_id, fecha))
SELECT * RENAME (_id AS stored_id), IF(_id IS NULL, 'inserted', 'updated') AS outcome FROM written
UNION ALL
SELECT *, 'kept' FROM ${stored_measurements} ANTI JOIN written USING (_id)
