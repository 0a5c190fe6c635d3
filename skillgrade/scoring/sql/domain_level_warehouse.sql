-- uses: domain_conditions, level_scale
WITH rungs AS (
    SELECT id_carga, fk_fecha, matricula, rol, matricula_calificador, rol_calificador, fk_chapter, rung,
           bool_and(coalesce(have >= need, false)) AS holds
    FROM domain_conditions
    GROUP BY ALL
), levels AS (
    SELECT * EXCLUDE (rung, holds), max(if(holds, rung, 0)) AS n_nivel FROM rungs GROUP BY ALL
)
SELECT levels.*, computed AS nivel FROM levels JOIN level_scale USING (n_nivel)
