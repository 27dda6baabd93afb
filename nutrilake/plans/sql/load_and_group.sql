-- The merged tables take the names of the stored ones, and are then grouped like them.
WITH merged_measurements AS ${upsert_measurements},
merged_children AS ${upsert_children},
places AS ${upsert_geography},
classes AS ${upsert_bands_and_levels}
SELECT * FROM (
    WITH mediciones AS MATERIALIZED (SELECT row_number() OVER () AS _id, * FROM merged_measurements),
    ninos AS (SELECT * RENAME (nino_id AS _id) FROM merged_children),
    provincias AS (SELECT member_id AS _id, nombre FROM places WHERE tabla = 'provincias'),
    cantones AS (SELECT member_id AS _id, nombre, parent_id AS provincia_id FROM places WHERE tabla = 'cantones'),
    parroquias AS (SELECT member_id AS _id, nombre, parent_id AS canton_id FROM places WHERE tabla = 'parroquias'),
    intervalos AS (SELECT member_id AS _id, etiqueta AS nombre FROM classes WHERE tabla = 'intervalos'),
    niveles AS (SELECT member_id AS _id, simbolo, etiqueta AS descripcion FROM classes WHERE tabla = 'niveles')
    SELECT * FROM ${group_measurements}
)
