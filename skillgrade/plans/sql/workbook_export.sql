-- Empty text is written as a blank cell, and so comes back as null.
-- uses: domain_level_workbook, behaviour_sheet, overall_level_workbook
SELECT source_file, sheet_no, position, nullif(matricula, '') AS matricula, nullif(rol, '') AS rol,
       nullif(matricula_calificador, '') AS matricula_calificador, nullif(rol_calificador, '') AS rol_calificador,
       nullif(chapter, '') AS chapter, nullif(coalesce(capacidad, competencia), '') AS item, n_nivel,
       nullif(coalesce(observacion_x, evidencia), '') AS note
FROM (SELECT *, 1 AS sheet_no, row_number() OVER (PARTITION BY source_file ORDER BY row_index, catalog_row) - 1 AS position
      FROM domain_level_workbook
      UNION ALL BY NAME SELECT *, 2 AS sheet_no FROM behaviour_sheet
      UNION ALL BY NAME SELECT *, 3 AS sheet_no FROM overall_level_workbook)
