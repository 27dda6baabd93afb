WITH visits AS ${loadable_visits},
mentions (tabla, member_id, nombre, tipo, parent_id, turn) AS (
    SELECT 'provincias', provincia_id, ent_des_prov, NULL, NULL, turn FROM visits
    UNION ALL SELECT 'cantones', canton_id, ent_des_cant, NULL, provincia_id, turn FROM visits
    UNION ALL SELECT 'parroquias', parroquia_id, ent_des_parr, ent_des_tip_parr, canton_id, turn FROM visits
),
loaded AS (
    SELECT * EXCLUDE (turn) FROM mentions WHERE member_id IS NOT NULL
    QUALIFY turn = max(turn) OVER (PARTITION BY tabla, member_id)
),
members (tabla, member_id, nombre, tipo, parent_id) AS (
    SELECT 'provincias', _id, nombre, NULL, NULL FROM provincias
    UNION ALL SELECT 'cantones', _id, nombre, NULL, provincia_id FROM cantones
    UNION ALL SELECT 'parroquias', _id, nombre, tipo, canton_id FROM parroquias
)
SELECT *, 'inserted' AS outcome FROM loaded ANTI JOIN members USING (tabla, member_id)
UNION ALL SELECT *, 'updated' FROM loaded SEMI JOIN members USING (tabla, member_id)
UNION ALL SELECT *, 'kept' FROM members ANTI JOIN loaded USING (tabla, member_id)
