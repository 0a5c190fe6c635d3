-- uses: overall_level_warehouse, standing_loads
SELECT CASE grouping(fk_chapter, rol) WHEN 0 THEN 'role' WHEN 1 THEN 'chapter' ELSE 'period' END AS grain,
       fk_fecha, fk_chapter, rol, count(DISTINCT matricula) AS n_people,
       count(DISTINCT matricula) FILTER (n_nivel = 0) AS n_level_0,
       count(DISTINCT matricula) FILTER (n_nivel = 1) AS n_level_1,
       count(DISTINCT matricula) FILTER (n_nivel = 2) AS n_level_2,
       count(DISTINCT matricula) FILTER (n_nivel = 3) AS n_level_3,
       count(DISTINCT matricula) FILTER (n_nivel = 4) AS n_level_4,
       count(DISTINCT matricula) FILTER (n_nivel = 5) AS n_level_5,
       count(DISTINCT matricula) FILTER (n_nivel IS NULL) AS n_unscored,
       count(DISTINCT matricula) FILTER (n_nivel >= 3) / count(DISTINCT matricula) AS competent_share
FROM (SELECT * REPLACE (lower(rtrim(rol, ' ')) AS rol) FROM overall_level_warehouse WHERE matricula IS NOT NULL)
SEMI JOIN standing_loads USING (id_carga)
GROUP BY fk_fecha, ROLLUP (fk_chapter, rol)
