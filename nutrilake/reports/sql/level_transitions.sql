-- The names of the levels happen to sort from mildest to worst.
WITH visits AS (SELECT nino_id, atemed_fecha, max(nivel) AS nivel FROM ${graded_visits} GROUP BY ALL),
steps AS (
    SELECT nino_id, nivel AS from_level, lead(nivel) OVER child AS to_level,
           lead(atemed_fecha) OVER child - atemed_fecha AS gap
    FROM visits
    WINDOW child AS (PARTITION BY nino_id ORDER BY atemed_fecha)
)
SELECT from_level, to_level, count(*) AS transitions, count(DISTINCT nino_id) AS children, avg(gap) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS share
FROM steps
WHERE to_level IS NOT NULL
GROUP BY from_level, to_level
