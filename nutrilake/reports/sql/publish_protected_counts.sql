WITH known AS (SELECT *, (idnivel, sexo, idintervalo) AS class FROM ${join_measurements} WHERE nino_id IS NOT NULL),
parishes AS (
    SELECT *, IF(count(DISTINCT nino_id) OVER (PARTITION BY class, parroquia_id) >= 10, parroquia_id, NULL) AS parish
    FROM known
),
cantons AS (
    SELECT *, IF(count(DISTINCT nino_id) OVER (PARTITION BY class, canton_id) >= 10, canton_id, NULL) AS canton
    FROM parishes WHERE parish IS NULL
),
provinces AS (
    SELECT *, IF(count(DISTINCT nino_id) OVER (PARTITION BY class, provincia_id) >= 10, provincia_id, NULL) AS province
    FROM cantons WHERE canton IS NULL
)
SELECT area_level, area_id, idnivel, sexo, idintervalo, count(DISTINCT nino_id) AS children, count(*) AS n_mediciones
FROM (
    SELECT 'parroquia' AS area_level, parish AS area_id, * FROM parishes WHERE parish IS NOT NULL
    UNION ALL BY NAME SELECT 'canton' AS area_level, canton AS area_id, * FROM cantons WHERE canton IS NOT NULL
    UNION ALL BY NAME SELECT IF(province IS NULL, 'total', 'provincia') AS area_level, province AS area_id, *
    FROM provinces
)
GROUP BY ALL
HAVING children >= 10
