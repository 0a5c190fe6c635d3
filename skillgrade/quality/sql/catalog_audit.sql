-- uses: current_catalog, role_requirements, standing_capabilities
WITH rated AS (
    SELECT lower(rtrim(chapter, ' ')) AS chapter, lower(rtrim(rol, ' ')) AS rol,
           count(*) AS ratings, count(DISTINCT matricula) AS people
    FROM standing_capabilities
    GROUP BY 1, 2
), listed AS (
    SELECT chapter, rol, count(name) FILTER (n > 1) AS repeated, sum(n) FILTER (name IS NULL)::BIGINT AS nameless
    FROM (SELECT lower(rtrim(chapter, ' ')) AS chapter, lower(rtrim(rol, ' ')) AS rol,
                 lower(rtrim(capacidad, ' ')) AS name, count(*) AS n
          FROM current_catalog
          GROUP BY 1, 2, 3)
    GROUP BY ALL
)
SELECT chapter, rol,
       CASE WHEN n_cores IS NULL THEN 'uncatalogued' WHEN ratings IS NULL THEN 'unused' ELSE 'used' END AS status,
       coalesce(ratings, 0) AS n_ratings, coalesce(people, 0) AS n_people,
       coalesce(repeated, 0) AS n_repeated, coalesce(nameless, 0) AS n_nameless,
       CASE WHEN n_cores = 0 AND n_complementarias = 0 THEN 3 WHEN n_cores = 0 THEN 2 ELSE 0 END AS floor_level,
       CASE WHEN n_cores IS NULL THEN 0 WHEN n_complementarias < 2 THEN 3 WHEN n_cores < 2 THEN 4 ELSE 5 END AS ceiling_level
FROM role_requirements JOIN listed USING (chapter, rol) FULL JOIN rated USING (chapter, rol)
WHERE chapter IS NOT NULL AND rol IS NOT NULL
