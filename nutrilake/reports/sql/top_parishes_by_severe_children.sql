WITH parishes AS (
    SELECT provincia_id, parroquia_id, nombre_parroquia, count(DISTINCT nino_id) AS children,
           count(DISTINCT nino_id) FILTER (ninos.idnivel = '00SEV') AS severe_children
    FROM ${join_measurements} LEFT JOIN ninos ON _id = nino_id
    WHERE provincia_id IS NOT NULL
    GROUP BY ALL
)
SELECT provincia_id,
       (row_number() OVER (PARTITION BY provincia_id ORDER BY severe_children DESC, parroquia_id))::INTEGER
           AS posicion,
       * EXCLUDE (provincia_id), severe_children / children AS severe_share
FROM parishes
WHERE severe_children > 0
QUALIFY posicion <= 5
