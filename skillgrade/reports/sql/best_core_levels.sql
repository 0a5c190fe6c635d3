-- uses: core_ratings
SELECT fk_fecha, fk_chapter, capacidad, matricula, max(n_nivel) AS best FROM core_ratings GROUP BY ALL
