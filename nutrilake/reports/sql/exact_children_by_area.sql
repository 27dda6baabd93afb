-- The true numbers that the sketches estimate.
SELECT ['canton_year', 'canton', 'year', 'total'][grouping(canton_id, anio) + 1] AS grain, canton_id, anio,
       count(*) AS n_rows, count(DISTINCT nino_id) AS children
FROM (SELECT *, year(atemed_fecha)::INTEGER AS anio FROM ${interpreted_visits} WHERE nino_id IS NOT NULL)
GROUP BY CUBE (canton_id, anio)
HAVING count(*) > 0
