WITH links (link, codes, ids) AS (VALUES
    ('mediciones.nino_id', ARRAY(SELECT nino_id FROM mediciones), ARRAY(SELECT _id FROM ninos)),
    ('mediciones.centro_id', ARRAY(SELECT centro_id FROM mediciones), ARRAY(SELECT _id FROM centros_salud)),
    ('mediciones.parroquia_id', ARRAY(SELECT parroquia_id FROM mediciones), ARRAY(SELECT _id FROM parroquias)),
    ('centros_salud.parroquia_id', ARRAY(SELECT parroquia_id FROM centros_salud), ARRAY(SELECT _id FROM parroquias)),
    ('parroquias.canton_id', ARRAY(SELECT canton_id FROM parroquias), ARRAY(SELECT _id FROM cantones)),
    ('cantones.provincia_id', ARRAY(SELECT provincia_id FROM cantones), ARRAY(SELECT _id FROM provincias)),
    ('ninos.idintervalo', ARRAY(SELECT idintervalo FROM ninos), ARRAY(SELECT _id FROM intervalos)),
    ('ninos.idnivel', ARRAY(SELECT idnivel FROM ninos), ARRAY(SELECT _id FROM niveles))
),
uses AS (SELECT link, unnest(codes) AS code FROM links),
members AS (SELECT link, unnest(ids) AS code FROM links),
orphans AS (
    SELECT link, count(code) AS orphan_rows, count(DISTINCT code) AS orphan_codes
    FROM uses ANTI JOIN members USING (link, code) GROUP BY ALL
),
unused AS (SELECT link, count(*) AS unused_targets FROM members ANTI JOIN uses USING (link, code) GROUP BY ALL)
SELECT link, len(codes) AS n_rows, len(codes) - list_count(codes) AS null_rows,
       coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_codes, 0) AS orphan_codes,
       coalesce(unused_targets, 0) AS unused_targets
FROM links LEFT JOIN orphans USING (link) LEFT JOIN unused USING (link)
