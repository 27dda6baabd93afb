SELECT archivo_id, measure, count(value) AS n_values, count(*) - count(value) AS n_missing,
       median(value) AS median_value
FROM ${surviving_measures}
GROUP BY ALL
