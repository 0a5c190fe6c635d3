-- uses: domain_level_workbook
WITH classed AS (
    SELECT source_file,
           CASE WHEN rol IS NULL OR chapter IS NULL OR capacidad IS NULL THEN 'null key'
                WHEN EXISTS (FROM hoja_categoria c
                             WHERE c.rol || c.chapter || c.capacidad = r.rol || r.chapter || r.capacidad
                               AND (c.rol != r.rol OR c.chapter != r.chapter)) THEN 'collision'
                WHEN EXISTS (FROM hoja_categoria c
                             WHERE c.rol = r.rol AND c.chapter = r.chapter AND c.capacidad = r.capacidad) THEN 'exact'
                WHEN EXISTS (FROM hoja_categoria c
                             WHERE lower(rtrim(c.rol, ' ')) = lower(rtrim(r.rol, ' '))
                               AND lower(rtrim(c.chapter, ' ')) = lower(rtrim(r.chapter, ' '))
                               AND lower(rtrim(c.capacidad, ' ')) = lower(rtrim(r.capacidad, ' '))) THEN 'near'
                ELSE 'unmatched' END AS outcome
    FROM hoja_capacidades r
), multiplied AS (
    SELECT source_file, row_index FROM domain_level_workbook GROUP BY ALL HAVING count(*) > 1
), unearned AS (
    SELECT source_file, matricula FROM domain_level_workbook WHERE matricula IS NOT NULL
    EXCEPT
    SELECT source_file, matricula FROM domain_level_workbook WHERE subcategoria_capacidad IN ('PRINCIPAL', 'COMPLEMENTARIA')
)
SELECT source_file, count(*) AS n_ratings, count(*) FILTER (outcome = 'null key') AS n_null_key,
       count(*) FILTER (outcome = 'collision') AS n_collision, count(*) FILTER (outcome = 'exact') AS n_exact,
       count(*) FILTER (outcome = 'near') AS n_near, count(*) FILTER (outcome = 'unmatched') AS n_unmatched,
       (SELECT count(*) FROM multiplied m WHERE m.source_file = classed.source_file) AS n_multiplied,
       (SELECT count(*) FROM unearned u WHERE u.source_file = classed.source_file) AS n_unearned
FROM classed
GROUP BY source_file
