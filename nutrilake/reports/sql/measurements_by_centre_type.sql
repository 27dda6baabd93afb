SELECT simbolo_tipo, descripcion_tipo, idnivel, count(DISTINCT centro_id) AS centres,
       count(DISTINCT nino_id) AS children, count(*) AS n_mediciones
FROM ${measurements_with_child} LEFT JOIN centros_salud c ON c._id = centro_id
GROUP BY ALL
