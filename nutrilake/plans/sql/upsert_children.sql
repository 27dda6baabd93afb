WITH loaded AS (
    SELECT nino_id, sexo, fecha_nacimiento, idintervalo, idnivel
    FROM ${loadable_visits}
    QUALIFY turn = max(turn) OVER (PARTITION BY nino_id)
)
SELECT *, IF(nino_id IN (SELECT _id FROM ninos), 'updated', 'inserted') AS outcome FROM loaded
UNION ALL
SELECT _id, sexo, fecha_nacimiento, idintervalo, idnivel, 'kept' FROM ninos ANTI JOIN loaded ON _id = nino_id
