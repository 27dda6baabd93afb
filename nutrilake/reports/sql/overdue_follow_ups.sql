WITH dated AS (
    SELECT *, IF(centro_id IS NULL, max(atemed_fecha) OVER (), max(atemed_fecha) OVER (PARTITION BY centro_id))
                  AS reported_until
    FROM ${interpreted_visits}
    WHERE atemed_fecha IS NOT NULL
),
latest AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY nino_id
        ORDER BY atemed_fecha DESC, nivel = 'SEVERA' DESC, nivel = 'MODERADA' DESC, archivo_id DESC, fila DESC) = 1
)
SELECT nino_id, centro_id, nivel, atemed_fecha AS last_visit,
       (reported_until - atemed_fecha - IF(nivel = 'SEVERA', 30, 60))::INTEGER AS days_overdue
FROM latest
WHERE nino_id IS NOT NULL AND nivel IN ('SEVERA', 'MODERADA') AND days_overdue > 0
