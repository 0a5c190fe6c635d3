-- uses: domain_level_warehouse, level_scale
SELECT id_carga, fecha AS fk_fecha, matricula, rol, matricula_calificador, rol_calificador,
       pk_chapter AS fk_chapter, pk_comportamiento AS fk_comportamiento, n_nivel, rated AS nivel
FROM resultado_comportamiento
LEFT JOIN d_chapter ON lower(rtrim(d_chapter.descripcion, ' ')) = lower(rtrim(chapter, ' '))
LEFT JOIN d_comportamiento ON lower(rtrim(d_comportamiento.descripcion, ' ')) = lower(rtrim(comportamiento, ' '))
LEFT JOIN level_scale USING (n_nivel)
UNION ALL BY NAME
SELECT *, 4::BIGINT AS fk_comportamiento FROM domain_level_warehouse
