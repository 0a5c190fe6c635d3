-- uses: behaviour_fact
SELECT * EXCLUDE (nivel),
       count(*) FILTER (n_nivel >= 0) OVER person AS my0,
       count(*) FILTER (n_nivel >= 1) OVER person AS my1,
       count(*) FILTER (n_nivel >= 2) OVER person AS my2,
       count(*) FILTER (n_nivel >= 3) OVER person AS my3,
       count(*) FILTER (fk_comportamiento = 4 AND n_nivel >= 4) OVER person AS my4_domain_expertise,
       count(*) FILTER (fk_comportamiento != 4 AND n_nivel >= 4) OVER person AS my4_otros,
       count(*) FILTER (fk_comportamiento = 4 AND n_nivel >= 5) OVER person AS my5_domain_expertise,
       count(n_nivel) OVER person AS n_total
FROM behaviour_fact
WINDOW person AS (PARTITION BY id_carga, fk_fecha, matricula)
