-- One row per cleaned visit and measure, before the median fill.
SELECT archivo_id,
       unnest(['edad_meses', 'peso', 'talla', 'imc_z']) AS measure,
       unnest([edad_meses, peso, talla, imc_z]) AS value
FROM ${surviving_visits}
