-- Below 4, four rows must reach the level, so the fourth best one decides.
-- uses: behaviour_sheet
WITH people AS (
    SELECT source_file, matricula,
           max(n_nivel) FILTER (competencia = 'Domain expertise') AS best_domain,
           max(n_nivel) FILTER (competencia IS DISTINCT FROM 'Domain expertise') AS best_other,
           (list(n_nivel ORDER BY n_nivel DESC NULLS LAST))[4] AS fourth_best
    FROM behaviour_sheet
    GROUP BY ALL
), assessments AS (
    SELECT source_file, matricula, rol, matricula_calificador, rol_calificador, chapter, min(position) AS first_seen
    FROM behaviour_sheet
    GROUP BY ALL
)
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY first_seen) - 1 AS position,
       matricula, rol, matricula_calificador, rol_calificador, chapter,
       CASE WHEN best_domain >= 5 THEN 5
            WHEN best_domain >= 4 AND best_other >= 4 THEN 4
            WHEN fourth_best >= 1 THEN floor(least(fourth_best, 3))::INT
            ELSE 0 END AS n_nivel
FROM assessments
LEFT JOIN people USING (source_file, matricula)
