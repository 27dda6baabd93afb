SELECT archivo_id, fila,
       regexp_replace(pcte_ide, '\.0+\z', '') AS nino_id,
       CASE WHEN regexp_full_match(pcte_fec_nac, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND pcte_fec_nac >= '0001'
            THEN TRY_CAST(pcte_fec_nac[:10] AS DATE) END AS fecha_nacimiento,
       n.pcte_anios_en_meses AS edad_meses,
       n.pcte_peso AS peso,
       n.pcte_talla AS talla,
       n.pcte_ult_imc_edad_z AS imc_z,
       CASE WHEN edad_meses <= 12 THEN '0-12 meses' WHEN edad_meses <= 24 THEN '13-24 meses'
            WHEN edad_meses <= 36 THEN '25-36 meses' WHEN edad_meses <= 60 THEN '37-60 meses'
            WHEN edad_meses > 60 THEN 'Mayor a 60 meses' END AS intervalo_edad,
       regexp_replace(ent_cod_prov, '\.0+\z', '') AS provincia_id,
       regexp_replace(ent_cod_cant, '\.0+\z', '') AS canton_id,
       regexp_replace(ent_cod_parr, '\.0+\z', '') AS parroquia_id,
       CASE WHEN n.ent_id = floor(n.ent_id) AND abs(n.ent_id) < 1e15 THEN n.ent_id::BIGINT::VARCHAR END AS centro_id,
       regexp_replace(ent_ruc, '\.0+\z', '') AS ruc
FROM atenciones JOIN ${numeric_cells} n USING (archivo_id, fila)
