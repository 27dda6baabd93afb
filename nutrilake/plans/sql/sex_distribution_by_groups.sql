SELECT (row_number() OVER (ORDER BY count(*) DESC, sexo NULLS LAST))::INTEGER AS posicion,
       sexo, count(*) AS agrupaciones
FROM ${group_measurements}
GROUP BY sexo
