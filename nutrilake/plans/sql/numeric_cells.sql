-- The five numeric cells of each row as finite doubles, under their raw names.
SELECT archivo_id, fila, IF(isfinite(COLUMNS('^(pcte|ent)_')), COLUMNS('^(pcte|ent)_'), NULL)
FROM (
    SELECT archivo_id, fila,
           TRY_CAST(regexp_extract(
               COLUMNS(['pcte_anios_en_meses', 'pcte_peso', 'pcte_talla', 'pcte_ult_imc_edad_z', 'ent_id']),
               '^[\t-\r ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*\z', 1) AS DOUBLE)
    FROM atenciones
)
