-- Each measurement with the band of its own age and the attributes stored on its child.
SELECT m.*, n.sexo, n.fecha_nacimiento, n.idintervalo, n.idnivel,
       CASE WHEN edad_meses <= 12 THEN '0-12 meses' WHEN edad_meses <= 24 THEN '13-24 meses'
            WHEN edad_meses <= 36 THEN '25-36 meses' WHEN edad_meses <= 60 THEN '37-60 meses'
            ELSE 'Mayor a 60 meses' END AS intervalo_edad_grupo
FROM ${stored_measurements} m LEFT JOIN ninos n ON n._id = m.nino_id
