SELECT * EXCLUDE (place, entry), (place + 99) // 100 AS pagina, (n_mediciones + 99) // 100 AS paginas,
       list(entry ORDER BY place) AS mediciones_detalle
FROM ${listed_measurements}
GROUP BY ALL
