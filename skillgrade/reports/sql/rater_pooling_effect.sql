-- uses: capability_counters, domain_conditions, standing_loads
WITH rungs AS (
    SELECT fk_fecha, matricula, rol, matricula_calificador, rol_calificador, fk_chapter, rung,
           bool_and(coalesce(have >= need, false)) AS holds, bool_and(coalesce(alone >= need, false)) AS holds_alone
    FROM (SELECT *, (SELECT count(*) FROM capability_counters r
                     WHERE r.id_carga = c.id_carga AND r.matricula = c.matricula
                       AND r.matricula_calificador IS NOT DISTINCT FROM c.matricula_calificador
                       AND r.n_nivel >= counter[3]::INT
                       AND lower(rtrim(r.tipo_capacidad, ' ')) = if(counter LIKE '%core', 'principal', 'complementaria')) AS alone
          FROM domain_conditions c SEMI JOIN standing_loads USING (id_carga)
          WHERE matricula IS NOT NULL)
    GROUP BY ALL
), levels AS (
    SELECT * EXCLUDE (rung, holds, holds_alone),
           max(if(holds, rung, 0)) AS pooled_level, max(if(holds_alone, rung, 0)) AS solo_level
    FROM rungs
    GROUP BY ALL
)
SELECT * EXCLUDE (pooled_level, solo_level),
       count(DISTINCT [matricula_calificador]) OVER (PARTITION BY fk_fecha, matricula) AS n_raters, pooled_level, solo_level
FROM levels
QUALIFY n_raters >= 2
