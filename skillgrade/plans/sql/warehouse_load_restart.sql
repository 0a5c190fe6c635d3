-- uses: warehouse_load
SELECT fact, fk_fecha, n_nivel, count(*) AS n_rows, count(DISTINCT matricula) AS n_people FROM warehouse_load GROUP BY ALL
