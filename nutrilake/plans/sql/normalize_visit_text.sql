-- DuckDB upper-cases one character at a time, so the sharp s is expanded by hand.
SELECT *,
       CASE WHEN atemed_des_cie10 LIKE '%SEVERA%' THEN 'SEVERA'
            WHEN atemed_des_cie10 LIKE '%MODERADA%' THEN 'MODERADA'
            WHEN atemed_des_cie10 LIKE '%LEVE%' THEN 'LEVE'
            ELSE 'NO ESPECIFICADA' END AS nivel
FROM (
    SELECT archivo_id, fila,
           regexp_replace(
               upper(replace(regexp_replace(
                   concat(COLUMNS('cie10|ent_des_|ent_nom|ent_sim_'), ''),
                   '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g'), 'ß', 'SS')),
               '^NAN\z|[^\pL\pN\t-\r\x85\pZ_]', '', 'g'),
           ifnull(COLUMNS('pcte_cat_'), 'DESCONOCIDO')
    FROM atenciones
)
