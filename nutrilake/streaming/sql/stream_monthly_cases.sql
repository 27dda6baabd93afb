SELECT date_trunc('month', atemed_fecha)::DATE AS mes, provincia_id, nivel,
       count(DISTINCT (nino_id, atemed_fecha)) AS visits, count(DISTINCT nino_id) AS children
FROM ${graded_visits}
GROUP BY ALL
