-- Each accepted load with the one it replaces.
-- uses: warehouse_load_validation
SELECT id_carga AS reload, lag(id_carga) OVER (PARTITION BY fk_fecha ORDER BY id_carga) AS previous_load
FROM warehouse_load_validation
WHERE verdict = 'accepted'
QUALIFY previous_load IS NOT NULL
