WITH visits AS ${loadable_visits},
loaded (tabla, member_id, etiqueta, simbolo) AS (
    SELECT 'intervalos', idintervalo, intervalo_edad, NULL FROM visits
    UNION SELECT 'niveles', idnivel, nivel, nivel[:3] FROM visits
),
members (tabla, member_id, etiqueta, simbolo) AS (
    SELECT 'intervalos', _id, nombre, NULL FROM intervalos
    UNION ALL SELECT 'niveles', _id, descripcion, simbolo FROM niveles
)
SELECT *, 'inserted' AS outcome FROM loaded ANTI JOIN members USING (tabla, member_id)
UNION ALL SELECT *, 'updated' FROM loaded SEMI JOIN members USING (tabla, member_id)
UNION ALL SELECT *, 'kept' FROM members ANTI JOIN loaded USING (tabla, member_id)
