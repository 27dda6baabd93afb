-- Every landed row with its parsed fields, cleaned text and level.
SELECT p.*, t.* EXCLUDE (archivo_id, fila), a.pcte_sexo AS sexo, a.pcte_ide, a.pcte_fec_nac, a.atemed_fecha
FROM atenciones a
JOIN ${parse_visit_fields} p USING (archivo_id, fila)
JOIN ${normalize_visit_text} t USING (archivo_id, fila)
