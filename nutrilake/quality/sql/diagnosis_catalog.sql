SELECT v.atemed_cie10, v.atemed_des_cie10, nivel, count(*) AS n_rows, count(DISTINCT nino_id) AS children,
       count(DISTINCT a.atemed_des_cie10) AS spellings
FROM ${interpreted_visits} v JOIN atenciones a USING (archivo_id, fila)
GROUP BY ALL
