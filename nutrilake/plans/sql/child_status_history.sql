WITH states AS (
    SELECT _id AS nino_id, idintervalo, idnivel, 0 AS batch_seq, 0 AS turn FROM ninos
    UNION ALL
    SELECT nino_id, idintervalo, idnivel, batch_seq, turn FROM ${loadable_visits}
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY nino_id ORDER BY turn)
              - row_number() OVER (PARTITION BY nino_id, idintervalo, idnivel ORDER BY turn) AS island
    FROM states
)
SELECT nino_id, row_number() OVER child AS version_no, idintervalo, idnivel, count(*) AS states,
       min(batch_seq) AS from_batch_seq, lead(min(batch_seq)) OVER child AS to_batch_seq
FROM islands
GROUP BY nino_id, idintervalo, idnivel, island
WINDOW child AS (PARTITION BY nino_id ORDER BY min(turn))
