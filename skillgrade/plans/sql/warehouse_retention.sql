-- uses: fact_rows, warehouse_load_validation
WITH periods AS (
    SELECT fk_fecha, min(id_carga) AS first_load, max(id_carga) AS last_load,
           row_number() OVER (ORDER BY fk_fecha DESC) <= 6 AS kept
    FROM warehouse_load_validation
    WHERE verdict = 'accepted'
    GROUP BY fk_fecha
)
SELECT fact, fk_fecha, kept, count(*) AS rows_published,
       count(*) FILTER (kept AND id_carga = last_load) AS rows_in_force, rows_in_force AS rows_stored
FROM fact_rows JOIN periods USING (fk_fecha)
WHERE id_carga IN (first_load, last_load)
GROUP BY fact, fk_fecha, kept
