-- The landed rows that name a child, a day and a level.
SELECT * FROM ${interpreted_visits}
WHERE nino_id IS NOT NULL AND atemed_fecha IS NOT NULL AND nivel != 'NO ESPECIFICADA'
