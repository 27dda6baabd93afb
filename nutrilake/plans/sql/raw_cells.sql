-- One row per required cell, null or not.
SELECT archivo_id, fila, column_name, cell
FROM (SELECT * EXCLUDE (atemed_fecha, atemed_nota) FROM atenciones)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (archivo_id, fila))))
