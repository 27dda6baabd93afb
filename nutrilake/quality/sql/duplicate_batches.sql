WITH contents AS (
    SELECT archivo_id, count(DISTINCT fila) AS n_rows, list(cell ORDER BY fila, column_name) AS cells
    FROM ${raw_cells}
    GROUP BY archivo_id
)
SELECT archivo_id, ruta, arg_min(archivo_id, ruta) OVER alike AS original_id, n_rows
FROM contents JOIN archivos USING (archivo_id)
WINDOW alike AS (PARTITION BY cells)
QUALIFY ruta > min(ruta) OVER alike
