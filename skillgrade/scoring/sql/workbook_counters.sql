-- uses: domain_level_workbook, behaviour_sheet, overall_level_workbook
WITH evidence AS (
    SELECT source_file, matricula, subcategoria_capacidad AS category, n_nivel_expertise,
           if(category = 'PRINCIPAL', n_nivel, NULL) AS core,
           if(category = 'COMPLEMENTARIA', n_nivel, NULL) AS complementary
    FROM domain_level_workbook
    UNION ALL BY NAME SELECT source_file, matricula, competencia, n_nivel AS behaviour FROM behaviour_sheet
    UNION ALL BY NAME SELECT source_file, matricula, n_nivel AS overall FROM overall_level_workbook
)
SELECT source_file, matricula,
       count(*) FILTER (category = 'PRINCIPAL') AS n_cores,
       count(*) FILTER (category = 'COMPLEMENTARIA') AS n_complementarias,
       count(*) FILTER (core >= 2) AS my2_core,
       count(*) FILTER (core >= 3) AS my3_core,
       count(*) FILTER (core >= 4) AS my4_core,
       count(*) FILTER (core >= 5) AS my5_core,
       count(*) FILTER (complementary >= 2) AS my2_complementaria,
       count(*) FILTER (complementary >= 4) AS my4_complementaria,
       count(*) FILTER (complementary >= 5) AS my5_complementaria,
       max(n_nivel_expertise) AS domain_level,
       count(*) FILTER (behaviour >= 0) AS my0,
       count(*) FILTER (behaviour >= 1) AS my1,
       count(*) FILTER (behaviour >= 2) AS my2,
       count(*) FILTER (behaviour >= 3) AS my3,
       count(*) FILTER (competencia = 'Domain expertise' AND behaviour >= 4) AS my4_domain_expertise,
       count(*) FILTER (competencia IS DISTINCT FROM 'Domain expertise' AND behaviour >= 4) AS my4_otros,
       count(*) FILTER (competencia = 'Domain expertise' AND behaviour >= 5) AS my5_domain_expertise,
       count(behaviour) AS n_total,
       max(overall) AS overall_level
FROM evidence
GROUP BY ALL
