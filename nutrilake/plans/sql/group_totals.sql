SELECT count(*) AS total_agrupaciones, avg(len(mediciones_detalle)) AS promedio_mediciones_por_grupo
FROM ${group_measurements}
