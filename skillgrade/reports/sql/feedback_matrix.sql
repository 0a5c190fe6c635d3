-- uses: staged_ratings, standing_loads
WITH ratings AS (
    SELECT fecha, matricula, kind, lower(rtrim(item, ' ')) AS item, lower(rtrim(rol_calificador, ' ')) AS rater, n_nivel
    FROM staged_ratings SEMI JOIN standing_loads USING (id_carga)
    WHERE n_nivel BETWEEN 0 AND 5 AND matricula IS NOT NULL AND item IS NOT NULL
)
SELECT fecha, matricula, kind, item, count(*) AS n_ratings,
       avg(n_nivel) FILTER (rater = 'lider') AS lead_level,
       avg(n_nivel) FILTER (rater = 'autoevaluacion') AS self_level,
       avg(n_nivel) FILTER (rater = 'par') AS peer_level,
       avg(n_nivel) FILTER (rater IS NULL OR rater NOT IN ('lider', 'autoevaluacion', 'par')) AS other_level,
       self_level - lead_level AS self_gap
FROM ratings
GROUP BY fecha, matricula, kind, item
