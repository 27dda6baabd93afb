SELECT * EXCLUDE (n_mediciones, place, entry), list(entry ORDER BY place) AS mediciones_detalle
FROM ${listed_measurements}
GROUP BY ALL
