WITH files AS ${landed_headers},
numbers AS ${numeric_cells},
entries AS (SELECT archivo_id, unnest(names) AS name FROM files),
sizes AS (SELECT archivo_id, count(*) AS n FROM atenciones GROUP BY ALL),
faults AS (
    SELECT archivo_id, 1 AS priority, 'unreadable' AS status, NULL AS name FROM files WHERE names IS NULL
    UNION ALL
    SELECT archivo_id, 2, 'duplicate_column', name FROM entries GROUP BY archivo_id, name HAVING count(*) > 1
    UNION ALL
    SELECT archivo_id, 3, 'missing_column', name FROM files JOIN ${required_names} ON NOT list_contains(names, name)
    UNION ALL
    SELECT archivo_id, 4, 'empty', NULL FROM files ANTI JOIN sizes USING (archivo_id)
    UNION ALL
    SELECT DISTINCT archivo_id, 5, 'non_integral', 'ENT_ID' FROM numbers WHERE ent_id != floor(ent_id)
    UNION ALL
    SELECT archivo_id, 6, 'all_null_column', upper(column_name) FROM ${raw_cells}
    WHERE column_name NOT IN ('ent_ruc', 'ent_id') GROUP BY archivo_id, column_name HAVING count(cell) = 0
    UNION ALL
    SELECT archivo_id, 6, 'all_null_column', 'ENT_ID' FROM numbers GROUP BY archivo_id HAVING count(ent_id) = 0
),
verdicts AS (
    SELECT archivo_id, status, string_agg(name, ',' ORDER BY name) AS detail
    FROM faults GROUP BY archivo_id, priority, status
    QUALIFY priority = min(priority) OVER (PARTITION BY archivo_id)
)
SELECT archivo_id, ruta, batch_seq, coalesce(n, 0) AS rows_read, coalesce(status, 'ok') AS status, detail
FROM files LEFT JOIN sizes USING (archivo_id) LEFT JOIN verdicts USING (archivo_id)
