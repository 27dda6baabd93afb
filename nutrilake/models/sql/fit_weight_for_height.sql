SELECT sexo, idnivel, n_mediciones, IF(varied, intercept, NULL) AS intercept, IF(varied, slope, NULL) AS slope,
       IF(varied, r_squared, NULL) AS r_squared
FROM (
    SELECT sexo, idnivel, count(*) AS n_mediciones, count(DISTINCT peso) > 1 AND count(DISTINCT talla) > 1 AS varied,
           regr_intercept(ln(peso), ln(talla)) AS intercept, regr_slope(ln(peso), ln(talla)) AS slope,
           regr_r2(ln(peso), ln(talla)) AS r_squared
    FROM ${measurements_with_child}
    WHERE peso BETWEEN 1 AND 100 AND talla BETWEEN 30 AND 200
    GROUP BY sexo, idnivel
)
