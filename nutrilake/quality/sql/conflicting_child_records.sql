SELECT nino_id, count(DISTINCT fecha_nacimiento) AS birth_dates,
       count(DISTINCT nullif(upper(replace(
           regexp_replace(sexo, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g'), 'ß', 'SS')), '')) AS sexes,
       min(fecha_nacimiento) AS earliest_birth, max(fecha_nacimiento) AS latest_birth,
       count(*) AS n_rows, count(DISTINCT archivo_id) AS n_files
FROM ${interpreted_visits}
WHERE nino_id IS NOT NULL
GROUP BY nino_id
HAVING birth_dates > 1 OR sexes > 1
