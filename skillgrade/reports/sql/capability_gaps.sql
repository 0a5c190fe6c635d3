-- uses: best_core_levels
SELECT *, (rank() OVER (PARTITION BY fk_fecha, fk_chapter ORDER BY n_below DESC))::INT AS gap_rank
FROM (SELECT fk_fecha, fk_chapter, capacidad, count(*) AS n_people, count(*) FILTER (best < 3) AS n_below, avg(best) AS mean_level
      FROM best_core_levels
      GROUP BY ALL)
