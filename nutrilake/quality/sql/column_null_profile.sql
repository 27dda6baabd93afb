SELECT archivo_id, column_name, count(*) AS n_rows, count(cell) AS non_null,
       count(DISTINCT cell) AS distinct_values, count(cell) = 0 AS all_null
FROM ${raw_cells}
GROUP BY ALL
