-- The stored measurements with NaN read as null.
SELECT _id, nino_id, diagnostico_id, fecha, parroquia_id, centro_id,
       IF(isnan(edad_meses), NULL, edad_meses) AS edad_meses, IF(isnan(peso), NULL, peso) AS peso,
       IF(isnan(talla), NULL, talla) AS talla, IF(isnan(imc_z), NULL, imc_z) AS imc_z
FROM mediciones
