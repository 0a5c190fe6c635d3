WITH resolved AS (
    SELECT row_index, rol,
           (SELECT min(pk_chapter) FROM d_chapter
            WHERE lower(rtrim(descripcion, ' ')) = lower(rtrim(chapter, ' '))) AS fk_chapter,
           (SELECT min(pk_capacidad) FROM d_capacidad
            WHERE lower(rtrim(descripcion, ' ')) = lower(rtrim(capacidad, ' '))) AS fk_capacidad,
           CASE lower(rtrim(subcategoria_capacidad, ' '))
                WHEN 'principal' THEN 'Principal' WHEN 'complementaria' THEN 'Complementaria' END AS category
    FROM hoja_categoria
), winners AS (
    SELECT *, (fk_chapter, lower(rtrim(rol, ' ')), fk_capacidad, lower(category)) AS claim
    FROM resolved
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_index = max(row_index) OVER (PARTITION BY fk_chapter, lower(rtrim(rol, ' ')), fk_capacidad)
), versions AS (
    SELECT *, (fk_chapter, lower(rtrim(rol, ' ')), fk_capacidad, lower(rtrim(subcategoria_capacidad, ' '))) AS claim
    FROM f_capacidad_categoria
), existing AS (
    SELECT * EXCLUDE (claim),
           CASE WHEN fk_fecha_fin IS NOT NULL THEN 'history'
                WHEN EXISTS (FROM winners WHERE winners.claim = versions.claim) THEN 'kept'
                ELSE 'closed' END AS action
    FROM versions
)
SELECT * REPLACE (if(action = 'closed', 20241231, fk_fecha_fin) AS fk_fecha_fin) FROM existing
UNION ALL
SELECT fk_chapter, rol, fk_capacidad, category, NULL, 'added'
FROM winners
WHERE NOT EXISTS (FROM versions WHERE fk_fecha_fin IS NULL AND versions.claim = winners.claim)
