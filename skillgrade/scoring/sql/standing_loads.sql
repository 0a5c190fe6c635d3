-- uses: warehouse_load_validation
SELECT id_carga, fk_fecha AS period, row_number() OVER (ORDER BY fk_fecha) AS step,
       lead(fk_fecha) OVER (ORDER BY fk_fecha) AS next_period
FROM warehouse_load_validation
WHERE standing
