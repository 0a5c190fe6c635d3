-- uses: level_scale
SELECT id_carga, fecha AS fk_fecha, matricula, rol, matricula_calificador, rol_calificador,
       pk_chapter AS fk_chapter, pk_capacidad AS fk_capacidad, n_nivel, rated AS nivel, flag_conocimiento, comentario
FROM resultado_capacidad
LEFT JOIN d_chapter ON lower(rtrim(d_chapter.descripcion, ' ')) = lower(rtrim(chapter, ' '))
LEFT JOIN d_capacidad ON lower(rtrim(d_capacidad.descripcion, ' ')) = lower(rtrim(capacidad, ' '))
LEFT JOIN level_scale USING (n_nivel)
