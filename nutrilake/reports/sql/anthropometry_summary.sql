SELECT idnivel, intervalo_edad_grupo, measure, count(value) AS n_values, min(value) AS min_value,
       median(value) AS median_value, avg(value) AS mean_value, max(value) AS max_value
FROM ${body_measures}
GROUP BY ALL
