-- uses: staged_ratings, standing_loads
WITH given AS (
    SELECT fecha, matricula_calificador AS rater, matricula AS rated, count(*) AS n, avg(n_nivel) AS mean
    FROM staged_ratings SEMI JOIN standing_loads USING (id_carga)
    WHERE n_nivel BETWEEN 0 AND 5
    GROUP BY ALL
)
SELECT a.fecha, a.rater AS id_a, b.rater AS id_b, a.n AS n_a_to_b, a.mean AS mean_a_to_b, b.n AS n_b_to_a,
       b.mean AS mean_b_to_a, a.mean >= 4 AND b.mean >= 4 AS mutual_high
FROM given a JOIN given b ON a.fecha = b.fecha AND a.rater = b.rated AND a.rated = b.rater
WHERE a.rater < b.rater
