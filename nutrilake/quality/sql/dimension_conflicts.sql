WITH visits AS ${loadable_visits},
claims (tabla, member_id, attribute, value) AS (
    SELECT 'provincias', provincia_id, 'ent_des_prov', ent_des_prov FROM visits
    UNION ALL SELECT 'cantones', canton_id, 'ent_des_cant', ent_des_cant FROM visits
    UNION ALL SELECT 'cantones', canton_id, 'provincia_id', provincia_id FROM visits
    UNION ALL SELECT 'parroquias', parroquia_id, 'ent_des_parr', ent_des_parr FROM visits
    UNION ALL SELECT 'parroquias', parroquia_id, 'canton_id', canton_id FROM visits
    UNION ALL SELECT 'centros_salud', centro_id, 'ent_nom', ent_nom FROM visits
    UNION ALL SELECT 'centros_salud', centro_id, 'parroquia_id', parroquia_id FROM visits
),
votes AS (SELECT *, count(*) AS n FROM claims WHERE member_id IS NOT NULL AND value != '' GROUP BY ALL)
SELECT tabla, member_id, attribute, count(*) AS variants, sum(n)::BIGINT AS n_rows,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_rows
FROM votes
GROUP BY ALL
HAVING count(*) > 1
