-- The names of the levels happen to sort from mildest to worst.
SELECT nino_id, max(nivel) AS worst_level, max(atemed_fecha) AS last_visit, count(*) AS graded_rows,
       string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
FROM ${accounted_visits} ANTI JOIN ninos ON _id = nino_id
WHERE nino_id IS NOT NULL AND nivel != 'NO ESPECIFICADA'
GROUP BY nino_id
HAVING count(reason) = count(*)
