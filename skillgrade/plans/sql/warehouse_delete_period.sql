-- uses: warehouse_load, standing_loads
SELECT fact, fk_fecha, count(*) AS rows_before, count(*) FILTER (step > 1) AS rows_after
FROM warehouse_load JOIN standing_loads ON period = fk_fecha
GROUP BY ALL
