-- The mended cells take the name of the raw table, and are then parsed like it.
WITH mended AS (
    SELECT * EXCLUDE (pcte_fec_nac, pcte_anios_en_meses, pcte_peso, pcte_talla, pcte_ult_imc_edad_z),
           regexp_replace(replace(COLUMNS('^pcte_(anios|peso|talla|ult)'), ',', '.'), '(?i) ?(kg|cm|meses)\z', ''),
           IF(regexp_full_match(pcte_fec_nac, '\d{5}'),
              (DATE '1899-12-30' + TRY_CAST(pcte_fec_nac AS INTEGER))::VARCHAR,
              regexp_replace(pcte_fec_nac, '^(\d\d)/(\d\d)/(\d{4})\z', '\3-\2-\1')) AS pcte_fec_nac
    FROM atenciones
),
reread AS (WITH atenciones AS (FROM mended) SELECT * FROM ${parse_visit_fields}),
last_rows AS (SELECT archivo_id, max(fila) AS fila FROM mended GROUP BY archivo_id, pcte_ide, pcte_fec_nac)
SELECT archivo_id, fila, reason AS rejected_for, m.nino_id, nivel, m.fecha_nacimiento,
       coalesce(m.edad_meses,
                datediff('month', m.fecha_nacimiento, atemed_fecha)
                - (day(atemed_fecha) < day(m.fecha_nacimiento)
                   AND NOT (atemed_fecha = last_day(atemed_fecha)
                            AND m.fecha_nacimiento = last_day(m.fecha_nacimiento)))::INTEGER) AS edad_meses,
       m.peso, m.talla, m.imc_z
FROM ${accounted_visits} JOIN reread m USING (archivo_id, fila) SEMI JOIN last_rows USING (archivo_id, fila)
WHERE reason IN ('null_key', 'null_measure', 'null_age_band') AND nivel != 'NO ESPECIFICADA'
  AND m.nino_id IS NOT NULL AND m.fecha_nacimiento IS NOT NULL AND m.peso IS NOT NULL AND m.talla IS NOT NULL
  AND m.centro_id IS NOT NULL AND m.parroquia_id IS NOT NULL
  AND (m.edad_meses IS NOT NULL OR atemed_fecha >= m.fecha_nacimiento)
