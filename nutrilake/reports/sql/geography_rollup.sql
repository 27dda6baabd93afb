SELECT CASE grouping(p._id, c._id, a._id) WHEN 0 THEN 'parroquia' WHEN 1 THEN 'canton' WHEN 3 THEN 'provincia'
                                          ELSE 'total' END AS area_level,
       p._id AS provincia_id, c._id AS canton_id, a._id AS parroquia_id, count(*) AS n_mediciones,
       count(DISTINCT nino_id) AS children, count(DISTINCT nino_id) FILTER (idnivel = '00SEV') AS severe_children
FROM ${measurements_with_child} m
LEFT JOIN parroquias a ON a._id = m.parroquia_id
LEFT JOIN cantones c ON c._id = a.canton_id
LEFT JOIN provincias p ON p._id = c.provincia_id
GROUP BY ROLLUP (p._id, c._id, a._id)
HAVING count(*) > 0
