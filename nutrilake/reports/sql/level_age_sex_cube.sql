SELECT grouping(idnivel, intervalo_edad_grupo, sexo)::INTEGER AS rolled_up, idnivel, intervalo_edad_grupo, sexo,
       count(*) AS n_mediciones, count(DISTINCT nino_id) AS children
FROM ${measurements_with_child}
GROUP BY CUBE (idnivel, intervalo_edad_grupo, sexo)
HAVING count(*) > 0
