-- The point of each parish that the clustering works on.
SELECT parroquia_id, count(*) AS children, avg((idnivel = '00SEV')::INTEGER) AS severe_share,
       avg((idnivel = '00MOD')::INTEGER) AS moderate_share, avg((idnivel = '00LEV')::INTEGER) AS mild_share
FROM (SELECT DISTINCT parroquia_id, nino_id, idnivel FROM ${measurements_with_child})
WHERE parroquia_id IS NOT NULL AND idnivel IN ('00SEV', '00MOD', '00LEV')
GROUP BY ALL
