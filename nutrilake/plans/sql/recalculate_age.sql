SELECT _id AS medicion_id, fecha, fecha_nacimiento, edad_meses,
       12 * (year(fecha) - year(fecha_nacimiento)) + month(fecha) - month(fecha_nacimiento)
       - (day(fecha) < day(fecha_nacimiento)
          AND NOT (fecha = last_day(fecha) AND fecha_nacimiento = last_day(fecha_nacimiento)))::INTEGER
           AS edad_meses_calculada,
       edad_meses - edad_meses_calculada AS diferencia
FROM ${measurements_with_child}
