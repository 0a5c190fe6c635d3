-- uses: staged_ratings
WITH assessments AS (
    SELECT id_carga, fecha, lower(rtrim(chapter, ' ')) AS chapter, matricula, rol, matricula_calificador, rol_calificador,
           list(DISTINCT kind) AS kinds, count(*) AS n, count(n_nivel) AS n_rated
    FROM staged_ratings
    GROUP BY ALL
)
SELECT id_carga, fecha, chapter, count(*) FILTER (len(kinds) = 2) AS n_paired,
       count(*) FILTER (kinds = ['capacidad']) AS n_capability_only,
       count(*) FILTER (kinds = ['comportamiento']) AS n_behaviour_only,
       sum(n)::BIGINT AS n_rows, sum(n - n_rated)::BIGINT AS n_blank
FROM assessments
GROUP BY ALL
