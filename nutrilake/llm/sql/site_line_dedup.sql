WITH pages AS (
    SELECT source, text, count(*) OVER (PARTITION BY source) AS host_pages
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
),
split AS (
    SELECT *, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM pages
),
lines AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z', '', 'g') AS bare FROM split),
judged AS (
    SELECT *, count(DISTINCT md5(text)) OVER (PARTITION BY source, bare) AS line_pages,
           source IS NOT NULL AND bare != '' AND line_pages >= 5 AND line_pages / host_pages > 0.02 AS unwanted
    FROM lines
),
stripped AS (
    SELECT source, text, count(*) FILTER (unwanted) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT unwanted), '') AS rest
    FROM judged
    GROUP BY source, text
)
SELECT doc_id, d.source, rest AS text, coalesce(removed, 0) AS removed_lines
FROM documents d LEFT JOIN stripped s ON d.source IS NOT DISTINCT FROM s.source AND d.text = s.text
