SELECT chapters.descripcion AS chapter, versions.rol, capabilities.descripcion AS capacidad,
       versions.subcategoria_capacidad AS tipo_capacidad
FROM f_capacidad_categoria AS versions
LEFT JOIN d_chapter AS chapters ON pk_chapter = fk_chapter
LEFT JOIN d_capacidad AS capabilities ON pk_capacidad = fk_capacidad
WHERE fk_fecha_fin IS NULL
