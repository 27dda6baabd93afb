WITH typed AS (
    SELECT archivo_id, entry, regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') AS name
    FROM (SELECT archivo_id, unnest(encabezado) AS entry FROM archivos)
    WHERE entry IS NOT NULL
),
present AS (SELECT archivo_id, name, count(*) AS entries, bool_or(entry != name) AS padded FROM typed GROUP BY ALL),
required AS (
    SELECT archivo_id, unnest((SELECT list(name) FROM ${required_names})) AS name
    FROM archivos WHERE encabezado IS NOT NULL
)
SELECT archivo_id, name AS column_name, 'missing' AS issue, 0 AS entries
FROM required ANTI JOIN present USING (archivo_id, name)
UNION ALL SELECT archivo_id, name, 'extra', entries FROM present ANTI JOIN required USING (archivo_id, name)
UNION ALL SELECT archivo_id, name, 'repeated', entries FROM present WHERE entries > 1
UNION ALL SELECT archivo_id, name, 'padded', entries FROM present WHERE padded
