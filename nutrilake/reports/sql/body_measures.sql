-- One row per measurement and body measure, with null for a value that is not finite.
SELECT * REPLACE (IF(isfinite(value), value, NULL) AS value)
FROM (
    SELECT idnivel, intervalo_edad_grupo, sexo, edad_meses,
           unnest(['peso', 'talla', 'imc_z']) AS measure, unnest([peso, talla, imc_z]) AS value
    FROM ${measurements_with_child}
)
