-- Each rater's highest level on every unit that at least two raters rated.
-- uses: standing_capabilities
SELECT fecha, matricula, item, matricula_calificador AS rater, max(n_nivel) AS value,
       count(*) OVER (PARTITION BY fecha, matricula, item) AS n_raters
FROM standing_capabilities
WHERE n_nivel BETWEEN 0 AND 5 AND matricula IS NOT NULL AND matricula_calificador IS NOT NULL AND item IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY n_raters >= 2
