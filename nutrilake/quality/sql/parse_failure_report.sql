WITH cells AS (
    SELECT archivo_id, column_name, cell,
           CASE column_name WHEN 'pcte_fec_nac' THEN fecha_nacimiento IS NULL
                            WHEN 'pcte_anios_en_meses' THEN edad_meses IS NULL
                            WHEN 'pcte_peso' THEN peso IS NULL
                            WHEN 'pcte_talla' THEN talla IS NULL
                            WHEN 'pcte_ult_imc_edad_z' THEN imc_z IS NULL
                            WHEN 'ent_id' THEN centro_id IS NULL END AS failed,
           count(*) OVER (PARTITION BY column_name) AS filled
    FROM ${raw_cells} JOIN ${parse_visit_fields} USING (archivo_id, fila)
    WHERE cell IS NOT NULL
)
SELECT column_name, cell AS raw_value, count(*) AS n_rows, count(DISTINCT archivo_id) AS n_files,
       count(*) / max(filled) AS share
FROM cells
WHERE failed
GROUP BY ALL
