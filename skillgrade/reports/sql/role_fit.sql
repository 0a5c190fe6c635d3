-- uses: current_catalog, domain_rungs, role_requirements, standing_capabilities
WITH skills AS (
    SELECT matricula, item, first(n_nivel ORDER BY fecha DESC, n_nivel DESC) AS skill
    FROM standing_capabilities
    WHERE matricula IS NOT NULL AND n_nivel BETWEEN 0 AND 5
    GROUP BY ALL
), listed AS (
    SELECT r.*, lower(rtrim(capacidad, ' ')) AS item, lower(rtrim(tipo_capacidad, ' ')) AS category,
           unnest((SELECT list(domain_rungs) FROM domain_rungs), recursive := true)
    FROM current_catalog c JOIN role_requirements r ON r.chapter = lower(rtrim(c.chapter, ' ')) AND r.rol = lower(rtrim(c.rol, ' '))
    WHERE n_cores > 0
), conditions AS (
    SELECT matricula, chapter, rol, rung, counter,
           CASE asks WHEN 'all cores' THEN n_cores WHEN 'share of cores' THEN n_cores / 2
                     WHEN 'share of complementaries' THEN n_complementarias / 2 ELSE 2 END AS need,
           count(*) FILTER (skill >= counter[3]::INT AND category = if(counter LIKE '%core', 'principal', 'complementaria')) AS have
    FROM skills JOIN listed USING (item)
    GROUP BY ALL
), fits AS (
    SELECT matricula, chapter, rol, max(rung) AS fit_level
    FROM (SELECT matricula, chapter, rol, rung FROM conditions GROUP BY ALL HAVING bool_and(have >= need))
    GROUP BY ALL
)
SELECT matricula, (row_number() OVER (PARTITION BY matricula ORDER BY fit_level DESC, chapter, rol))::INT AS fit_rank,
       chapter, rol, fit_level
FROM fits
QUALIFY fit_rank <= 3
