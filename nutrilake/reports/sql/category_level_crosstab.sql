SELECT indicador, categoria, count(*) FILTER (nivel = 'SEVERA') AS severe,
       count(*) FILTER (nivel = 'MODERADA') AS moderate, count(*) FILTER (nivel = 'LEVE') AS mild,
       count(*) AS n_rows
FROM ${clean_visits}
UNPIVOT (categoria FOR indicador IN (pcte_cat_peso_edad_z, pcte_cat_imc_edad_z, pcte_cat_peso_longtalla_z))
GROUP BY ALL
