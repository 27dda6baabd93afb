SELECT nino_id, min(atemed_fecha) OVER child AS first_visit,
       min(atemed_fecha) FILTER (nivel = 'SEVERA') OVER child AS first_severe,
       atemed_fecha AS last_visit, nivel, centro_id, peso
FROM ${graded_visits}
WINDOW child AS (PARTITION BY nino_id)
QUALIFY row_number() OVER (child ORDER BY atemed_fecha DESC, archivo_id DESC, fila DESC) = 1
