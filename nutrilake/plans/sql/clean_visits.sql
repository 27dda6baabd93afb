SELECT * REPLACE (coalesce(edad_meses, median(edad_meses) OVER file) AS edad_meses,
                  coalesce(imc_z, median(imc_z) OVER file) AS imc_z)
FROM ${surviving_visits}
WINDOW file AS (PARTITION BY archivo_id)
