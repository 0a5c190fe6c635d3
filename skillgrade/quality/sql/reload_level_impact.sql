-- uses: overall_level_warehouse, reloads
WITH people AS (
    SELECT DISTINCT id_carga, fk_fecha, matricula, n_nivel FROM overall_level_warehouse WHERE matricula IS NOT NULL
)
SELECT reload AS id_carga, previous_load, fk_fecha, matricula,
       CASE WHEN o.id_carga IS NULL THEN 'added' WHEN n.id_carga IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.n_nivel AS old_level, n.n_nivel AS new_level
FROM (FROM people JOIN reloads ON id_carga = previous_load) o
FULL JOIN (FROM people JOIN reloads ON id_carga = reload) n USING (reload, previous_load, fk_fecha, matricula)
WHERE o.id_carga IS NULL OR n.id_carga IS NULL OR o.n_nivel IS DISTINCT FROM n.n_nivel
