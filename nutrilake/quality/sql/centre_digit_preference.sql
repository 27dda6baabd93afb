WITH digits AS (
    SELECT centro_id, unnest(['peso', 'talla']) AS measure, floor(unnest([peso, talla]) * 10 + 0.5) % 10 AS digit
    FROM mediciones
    WHERE centro_id IS NOT NULL AND peso BETWEEN 1 AND 100 AND talla BETWEEN 30 AND 200
),
tallies AS (
    SELECT centro_id, measure, len(seen) AS n, [len([x FOR x IN seen IF x = d]) FOR d IN range(10)] AS counts
    FROM (SELECT centro_id, measure, list(digit) AS seen FROM digits GROUP BY ALL)
)
SELECT centro_id, measure, n AS n_values, (counts[1] + counts[6]) / n AS rounded_share,
       100 * sqrt(list_sum([pow(c - n / 10, 2) / (n / 10) FOR c IN counts]) / (9 * n)) AS score
FROM tallies
