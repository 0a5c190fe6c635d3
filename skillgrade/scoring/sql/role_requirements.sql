-- uses: current_catalog
SELECT lower(rtrim(chapter, ' ')) AS chapter, lower(rtrim(rol, ' ')) AS rol,
       count(*) FILTER (lower(rtrim(tipo_capacidad, ' ')) = 'principal') AS n_cores,
       count(*) FILTER (lower(rtrim(tipo_capacidad, ' ')) = 'complementaria') AS n_complementarias
FROM current_catalog
GROUP BY 1, 2
