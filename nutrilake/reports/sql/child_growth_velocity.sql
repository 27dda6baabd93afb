WITH visits AS (
    SELECT nino_id, atemed_fecha, peso, talla
    FROM ${interpreted_visits}
    WHERE nino_id IS NOT NULL AND atemed_fecha IS NOT NULL AND peso > 0 AND talla > 0
    QUALIFY row_number() OVER (PARTITION BY nino_id, atemed_fecha ORDER BY archivo_id DESC, fila DESC) = 1
)
SELECT v.nino_id, v.atemed_fecha, p.atemed_fecha AS previous_fecha,
       (v.atemed_fecha - p.atemed_fecha)::INTEGER AS days_between,
       1000 * (v.peso - p.peso) / days_between AS grams_per_day,
       (v.talla - p.talla) / days_between AS cm_per_day, v.peso < p.peso AS lost_weight
FROM visits v ASOF JOIN visits p ON v.nino_id = p.nino_id AND v.atemed_fecha > p.atemed_fecha
