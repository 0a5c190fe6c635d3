-- Below 4, every rated row must reach the level, so the weakest one decides.
-- uses: behaviour_fact, level_scale
WITH extremes AS (
    SELECT DISTINCT * EXCLUDE (fk_comportamiento, n_nivel, nivel),
           max(n_nivel) FILTER (fk_comportamiento = 4) OVER person AS best_domain,
           max(n_nivel) FILTER (fk_comportamiento != 4) OVER person AS best_other,
           coalesce(min(n_nivel) OVER person, 3) AS weakest
    FROM behaviour_fact
    WINDOW person AS (PARTITION BY id_carga, fk_fecha, matricula)
), levels AS (
    SELECT * EXCLUDE (best_domain, best_other, weakest),
           CASE WHEN best_domain >= 5 THEN 5
                WHEN best_domain >= 4 AND best_other >= 4 THEN 4
                WHEN weakest >= 0 THEN least(weakest, 3) END AS n_nivel
    FROM extremes
)
SELECT levels.*, computed AS nivel FROM levels LEFT JOIN level_scale USING (n_nivel)
