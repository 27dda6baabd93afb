SELECT idintervalo, intervalo_edad_grupo, count(*) AS n_mediciones, count(DISTINCT nino_id) AS children,
       count(*) - count(edad_meses) AS without_age,
       idintervalo = '00' || upper(intervalo_edad_grupo[:3]) AS agrees
FROM ${measurements_with_child}
GROUP BY ALL
