WITH counted AS (
    SELECT id_carga,
           (SELECT count(*) FROM resultado_capacidad c WHERE c.id_carga = l.id_carga) AS n_capability_rows,
           (SELECT count(*) FROM resultado_comportamiento b WHERE b.id_carga = l.id_carga) AS n_behaviour_rows,
           (SELECT count(fecha) FROM resultado_capacidad c WHERE c.id_carga = l.id_carga) AS n_dated,
           (SELECT count(DISTINCT fecha) FROM resultado_capacidad c WHERE c.id_carga = l.id_carga) AS n_periods,
           (SELECT min(fecha) FROM resultado_capacidad c WHERE c.id_carga = l.id_carga) AS period
    FROM (SELECT id_carga FROM resultado_capacidad UNION SELECT id_carga FROM resultado_comportamiento) l
), decided AS (
    SELECT *,
           CASE WHEN n_capability_rows = 0 THEN 'no_capabilities'
                WHEN n_dated < n_capability_rows THEN 'null_period'
                WHEN n_periods > 1 THEN 'several_periods'
                WHEN EXISTS (SELECT 1 FROM resultado_comportamiento b
                             WHERE b.id_carga = counted.id_carga AND b.fecha IS DISTINCT FROM period)
                    THEN 'stray_behaviours'
                ELSE 'accepted' END AS verdict
    FROM counted
)
SELECT id_carga, verdict, CASE WHEN verdict = 'accepted' THEN period END AS fk_fecha,
       id_carga IN (SELECT max(id_carga) FROM decided WHERE verdict = 'accepted' GROUP BY period) AS standing,
       n_capability_rows, n_behaviour_rows
FROM decided
