-- uses: behaviour_fact, person_levels
WITH blockers AS (
    SELECT *, count(*) OVER (PARTITION BY fk_fecha, matricula) AS n_blockers
    FROM (SELECT DISTINCT fk_fecha, matricula, overall_level, fk_comportamiento
          FROM person_levels JOIN behaviour_fact USING (id_carga, fk_fecha, matricula)
          WHERE overall_level <= 2 AND n_nivel = overall_level)
)
SELECT fk_fecha, overall_level, fk_comportamiento, count(*) AS n_blocked, count(*) FILTER (n_blockers = 1) AS n_sole
FROM blockers
GROUP BY ALL
