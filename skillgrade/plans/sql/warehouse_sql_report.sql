-- uses: warehouse_load
SELECT fk_fecha, fk_chapter, descripcion AS chapter,
       count(*) FILTER (fact = 'capacidad') AS n_capability_rows,
       count(*) FILTER (fact = 'comportamiento') AS n_behaviour_rows,
       count(*) FILTER (fact = 'expertise') AS n_overall_rows,
       avg(n_nivel) FILTER (fact = 'capacidad' AND n_nivel BETWEEN 0 AND 5) AS capability_mean,
       count(DISTINCT matricula) FILTER (fact = 'expertise') AS n_people,
       count(DISTINCT matricula) FILTER (fact = 'expertise' AND n_nivel >= 3) AS n_competent
FROM warehouse_load
LEFT JOIN d_chapter ON pk_chapter = fk_chapter
WHERE fk_fecha > (SELECT min(fk_fecha) FROM warehouse_load)
GROUP BY ALL
