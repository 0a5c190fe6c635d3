-- uses: domain_rungs
WITH matched AS (
    SELECT r.source_file, r.row_index, c.row_index AS catalog_row, matricula, r.rol, matricula_calificador,
           rol_calificador, r.chapter, r.capacidad, if(isnan(r.n_nivel), NULL, r.n_nivel) AS n_nivel,
           r.observacion AS observacion_x, subcategoria_capacidad, c.observacion AS observacion_y
    FROM hoja_capacidades r
    LEFT JOIN hoja_categoria c
           ON (r.rol || r.chapter || r.capacidad) IS NOT DISTINCT FROM (c.rol || c.chapter || c.capacidad)
), conditions AS (
    SELECT source_file, matricula, rung,
           count(*) FILTER (n_nivel >= counter[3]::INT
                            AND subcategoria_capacidad = if(counter LIKE '%core', 'PRINCIPAL', 'COMPLEMENTARIA')) AS have,
           CASE asks WHEN 'all cores' THEN count(*) FILTER (subcategoria_capacidad = 'PRINCIPAL')
                     WHEN 'share of cores' THEN count(*) FILTER (subcategoria_capacidad = 'PRINCIPAL') / 2
                     WHEN 'share of complementaries' THEN count(*) FILTER (subcategoria_capacidad = 'COMPLEMENTARIA') / 2
                     ELSE 2 END AS need
    FROM (SELECT *, unnest((SELECT list(domain_rungs) FROM domain_rungs), recursive := true) FROM matched)
    GROUP BY source_file, matricula, rung, counter, asks
), levels AS (
    SELECT source_file, matricula, max(rung) AS reached
    FROM (SELECT source_file, matricula, rung FROM conditions GROUP BY ALL HAVING bool_and(have >= need))
    GROUP BY ALL
)
SELECT matched.*, coalesce(reached, 0) AS n_nivel_expertise FROM matched LEFT JOIN levels USING (source_file, matricula)
