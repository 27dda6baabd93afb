-- Each workbook with its place in the load order and the names in its header.
SELECT archivo_id, ruta,
       row_number() OVER (ORDER BY ruta, archivo_id) AS batch_seq,
       [regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g')
        FOR entry IN encabezado IF entry IS NOT NULL] AS names
FROM archivos
WHERE ends_with(ruta, '.xlsx')
