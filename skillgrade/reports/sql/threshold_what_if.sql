-- uses: domain_conditions, standing_loads
WITH rungs AS (
    SELECT share_pct, min_count, fk_fecha, matricula, rol, matricula_calificador, rol_calificador, fk_chapter, rung,
           bool_and(coalesce(have >= need, false)) AS holds,
           bool_and(coalesce(have >= CASE WHEN asks LIKE 'share%' THEN need * share_pct / 50
                                          WHEN asks = 'several' THEN min_count
                                          ELSE need END, false)) AS would_hold
    FROM (SELECT *, unnest([1, 2, 3]) AS min_count
          FROM (SELECT *, unnest([25, 50, 75, 100]) AS share_pct FROM domain_conditions SEMI JOIN standing_loads USING (id_carga)))
    GROUP BY ALL
), levels AS (
    SELECT * EXCLUDE (rung, holds, would_hold), max(if(holds, rung, 0)) AS actual, max(if(would_hold, rung, 0)) AS n_nivel
    FROM rungs
    GROUP BY ALL
)
SELECT share_pct, min_count, fk_fecha, n_nivel, count(*) AS n_assessments,
       count(*) FILTER (actual < n_nivel) AS n_raised, count(*) FILTER (actual > n_nivel) AS n_lowered
FROM levels
GROUP BY ALL
