-- uses: capability_fact, current_catalog, standing_loads
WITH assessments AS (
    SELECT fk_fecha, matricula, rol, matricula_calificador, rol_calificador, fk_chapter,
           list(lower(rtrim(descripcion, ' '))) AS mentioned,
           list(if(n_nivel IS NULL, NULL, lower(rtrim(descripcion, ' ')))) AS rated
    FROM capability_fact
    SEMI JOIN standing_loads USING (id_carga)
    LEFT JOIN d_capacidad ON pk_capacidad = fk_capacidad
    GROUP BY ALL
), required AS (
    SELECT lower(rtrim(chapter, ' ')) AS chapter_name, lower(rtrim(rol, ' ')) AS role_name,
           lower(rtrim(capacidad, ' ')) AS name, bool_or(lower(rtrim(tipo_capacidad, ' ')) = 'principal') AS is_core
    FROM current_catalog
    WHERE capacidad IS NOT NULL AND lower(rtrim(tipo_capacidad, ' ')) IN ('principal', 'complementaria')
    GROUP BY ALL
)
SELECT assessments.* EXCLUDE (mentioned, rated), name AS capacidad, is_core,
       if(list_contains(mentioned, name), 'blank', 'absent') AS reason
FROM assessments
JOIN d_chapter ON pk_chapter = fk_chapter
JOIN required ON chapter_name = lower(rtrim(descripcion, ' ')) AND role_name = lower(rtrim(rol, ' '))
WHERE NOT list_contains(rated, name)
