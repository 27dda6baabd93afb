WITH outcomes (collection, outcome) AS (
    SELECT 'mediciones', outcome FROM ${upsert_measurements}
    UNION ALL SELECT 'ninos', outcome FROM ${upsert_children}
    UNION ALL SELECT 'centros_salud', outcome FROM ${upsert_centres}
    UNION ALL SELECT tabla, outcome FROM ${upsert_geography}
    UNION ALL SELECT tabla, outcome FROM ${upsert_bands_and_levels}
    UNION ALL SELECT 'mediciones_agrupadas', 'inserted' FROM ${load_and_group}
)
SELECT collection, count(*) AS documents, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated, count(*) FILTER (outcome = 'kept') AS kept
FROM outcomes
GROUP BY ALL
