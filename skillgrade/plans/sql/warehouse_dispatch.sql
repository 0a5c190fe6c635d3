-- uses: overall_level_warehouse, warehouse_load_validation
WITH decided AS (
    SELECT id_solicitud, id_carga,
           CASE WHEN lower(rtrim(accion_carga, ' ')) IS DISTINCT FROM 'expertise' THEN 'ignored'
                WHEN verdict IS NULL THEN 'empty'
                WHEN verdict != 'accepted' THEN 'refused'
                ELSE 'loaded' END AS outcome,
           if(outcome = 'loaded', v.fk_fecha, NULL) AS period,
           if(outcome = 'loaded', n_rows, 0) AS rows_written
    FROM solicitud_carga
    LEFT JOIN warehouse_load_validation v USING (id_carga)
    LEFT JOIN (SELECT id_carga, count(*) AS n_rows FROM overall_level_warehouse GROUP BY ALL) USING (id_carga)
)
SELECT id_solicitud, id_carga, outcome, period AS fk_fecha, lag(rows_written, 1, 0) OVER turn AS rows_deleted, rows_written,
       period IS NOT NULL AND lead(id_solicitud) OVER turn IS NULL AS in_force
FROM decided
WINDOW turn AS (PARTITION BY period ORDER BY id_solicitud)
