-- uses: standing_capabilities
SELECT fecha, item AS capacidad,
       (row_number() OVER (PARTITION BY fecha, item ORDER BY mean_level DESC, n_ratings DESC, matricula))::INT AS expert_rank,
       matricula, mean_level, n_ratings
FROM (SELECT fecha, item, matricula, avg(n_nivel) AS mean_level, count(*) AS n_ratings
      FROM standing_capabilities
      WHERE n_nivel BETWEEN 0 AND 5 AND item IS NOT NULL AND matricula != matricula_calificador
      GROUP BY ALL)
QUALIFY expert_rank <= 10
