SELECT archivo_id, count(*) AS rows_read,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       count(*) FILTER (reason = 'null_key') AS null_keys,
       count(*) FILTER (reason = 'null_measure') AS null_measures,
       count(*) FILTER (reason = 'unspecified_level') AS unspecified,
       count(*) FILTER (reason IN ('null_age_band', 'null_centre', 'null_parish')) AS quarantined,
       count(*) FILTER (reason IS NULL) AS loadable,
       loadable / rows_read AS loadable_share
FROM ${accounted_visits}
WHERE reason IS NULL OR reason NOT IN ('file_skipped', 'file_rejected')
GROUP BY archivo_id
