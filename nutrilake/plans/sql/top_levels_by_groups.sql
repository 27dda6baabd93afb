SELECT (row_number() OVER (ORDER BY count(*) DESC, idnivel NULLS LAST))::INTEGER AS posicion,
       idnivel, descripcion_nivel_desnutricion, count(*) AS agrupaciones
FROM ${group_measurements}
GROUP BY idnivel, descripcion_nivel_desnutricion
QUALIFY posicion <= 5
