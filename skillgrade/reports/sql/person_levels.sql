-- uses: domain_level_warehouse, overall_level_warehouse, standing_loads
SELECT fk_fecha, matricula, id_carga, domain_level, n_nivel AS overall_level, count(*) AS n_assessments,
       count(DISTINCT matricula_calificador) AS n_raters
FROM overall_level_warehouse
SEMI JOIN standing_loads USING (id_carga)
LEFT JOIN (SELECT id_carga, matricula, max(n_nivel) AS domain_level FROM domain_level_warehouse GROUP BY ALL)
     USING (id_carga, matricula)
WHERE matricula IS NOT NULL
GROUP BY ALL
