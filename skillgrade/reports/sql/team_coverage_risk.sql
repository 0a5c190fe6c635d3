-- uses: core_ratings
SELECT fk_fecha, matricula_calificador AS lead_id, capacidad, count(DISTINCT matricula) AS n_members,
       count(DISTINCT matricula) FILTER (n_nivel >= 3) AS n_competent, min(matricula) FILTER (n_nivel >= 3) AS sole_expert
FROM core_ratings
WHERE lower(rtrim(rol_calificador, ' ')) = 'lider' AND matricula_calificador IS NOT NULL
GROUP BY ALL
HAVING n_members >= 3 AND n_competent <= 1
