WITH reported AS (
    SELECT DISTINCT centro_id, date_trunc('month', atemed_fecha) AS mes
    FROM ${interpreted_visits}
    WHERE atemed_fecha IS NOT NULL
),
steps AS (
    SELECT *, lead(mes) OVER (PARTITION BY centro_id ORDER BY mes) AS next_mes, max(mes) OVER () AS last_mes
    FROM reported
)
SELECT centro_id, (mes + INTERVAL 1 MONTH)::DATE AS first_month,
       coalesce(next_mes - INTERVAL 1 MONTH, last_mes)::DATE AS last_month,
       datediff('month', mes, last_month)::INTEGER AS months, next_mes IS NULL AS is_open
FROM steps
WHERE centro_id IS NOT NULL AND months > 0
