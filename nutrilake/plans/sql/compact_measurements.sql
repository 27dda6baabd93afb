SELECT * RENAME (_id AS medicion_id), count(*) OVER same_key AS copies
FROM ${stored_measurements}
WINDOW same_key AS (PARTITION BY nino_id, diagnostico_id, fecha,
                                 IF(nino_id IS NULL OR diagnostico_id IS NULL OR fecha IS NULL, _id, NULL))
QUALIFY _id = min(_id) OVER same_key
