-- uses: domain_level_workbook
WITH sheet AS (
    SELECT source_file, 0 AS part, min(row_index) AS row_index, matricula, rol, matricula_calificador,
           rol_calificador, chapter, 'Domain expertise' AS competencia, n_nivel_expertise::DOUBLE AS n_nivel,
           NULL::VARCHAR AS evidencia
    FROM domain_level_workbook
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * REPLACE (if(isnan(n_nivel), NULL, n_nivel) AS n_nivel), 1 AS part FROM hoja_comportamiento
)
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY part, row_index) - 1 AS position,
       * EXCLUDE (source_file, part, row_index)
FROM sheet
