WITH seen AS (
    SELECT parroquia_id, year(atemed_fecha)::INTEGER AS anio, nino_id, bool_or(nivel = 'SEVERA') AS any_severe,
           bool_or(nivel = 'MODERADA') AS any_moderate, bool_or(nivel = 'LEVE') AS any_mild
    FROM ${interpreted_visits}
    WHERE nino_id IS NOT NULL AND parroquia_id IS NOT NULL AND atemed_fecha IS NOT NULL
    GROUP BY ALL
)
SELECT parroquia_id, anio, count(*) AS children, count(*) FILTER (any_severe) AS severe,
       count(*) FILTER (any_moderate AND NOT any_severe) AS moderate,
       count(*) FILTER (any_mild AND NOT any_moderate AND NOT any_severe) AS mild,
       (severe + moderate + mild) / children AS prevalence
FROM seen
GROUP BY parroquia_id, anio
