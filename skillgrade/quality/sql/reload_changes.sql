-- uses: reloads, staged_ratings
WITH compared AS (
    SELECT reload, previous_load, kind, matricula, rol, matricula_calificador, rol_calificador, chapter, item,
           list(n_nivel ORDER BY n_nivel) FILTER (id_carga = previous_load) AS olds,
           list(n_nivel ORDER BY n_nivel) FILTER (id_carga = reload) AS news
    FROM staged_ratings JOIN reloads ON id_carga IN (reload, previous_load)
    GROUP BY ALL
)
SELECT reload AS id_carga, * EXCLUDE (reload, olds, news),
       CASE WHEN olds IS NULL THEN 'added' WHEN news IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(olds), 0) AS old_rows, coalesce(len(news), 0) AS new_rows,
       list_max(olds) AS old_level, list_max(news) AS new_level
FROM compared
WHERE olds IS DISTINCT FROM news
