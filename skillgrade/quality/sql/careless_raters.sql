-- uses: standing_capabilities
WITH flatness AS (
    SELECT fecha, matricula_calificador, count(*) AS n_assessments, count(*) FILTER (flat) AS n_flat
    FROM (SELECT fecha, matricula, rol, matricula_calificador, rol_calificador, chapter,
                 count(n_nivel) >= 5 AND count(DISTINCT n_nivel) = 1 AS flat
          FROM standing_capabilities
          WHERE matricula_calificador IS NOT NULL
          GROUP BY ALL)
    GROUP BY ALL
), favourites AS (
    SELECT fecha, matricula_calificador, lower(trim(comentario, ' ')) AS top_comment, count(*) AS n
    FROM standing_capabilities
    WHERE trim(comentario, ' ') != ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY fecha, matricula_calificador ORDER BY n DESC, top_comment) = 1
)
SELECT flatness.*, top_comment, coalesce(n, 0) AS top_comment_rows
FROM flatness LEFT JOIN favourites USING (fecha, matricula_calificador)
WHERE n >= 10 OR (n_flat >= 2 AND n_flat >= n_assessments / 2)
