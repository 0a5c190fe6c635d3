-- Two distributions differ by what their overlap lacks of the whole.
-- uses: standing_loads, warehouse_load_validation
WITH ratings AS (
    SELECT id_carga, lower(rtrim(chapter, ' ')) AS chapter, if(n_nivel BETWEEN 0 AND 5, n_nivel, NULL) AS level
    FROM resultado_capacidad
), profiles AS (
    SELECT id_carga, chapter, count(level) AS n, avg(level) AS mean, histogram(level) AS counts FROM ratings GROUP BY ALL
), wanted AS (
    SELECT DISTINCT loads.id_carga, baseline.id_carga AS baseline_load, chapter
    FROM warehouse_load_validation loads
    LEFT JOIN standing_loads baseline ON baseline.next_period = loads.fk_fecha
    JOIN profiles ON profiles.id_carga IN (loads.id_carga, baseline.id_carga)
    WHERE verdict = 'accepted'
)
SELECT wanted.*,
       CASE WHEN baseline_load IS NULL THEN 'no_baseline' WHEN earlier.n IS NULL THEN 'new'
            WHEN later.n IS NULL THEN 'vanished' ELSE 'compared' END AS status,
       coalesce(later.n, 0) AS n_ratings, coalesce(earlier.n, 0) AS n_baseline, later.mean - earlier.mean AS mean_shift,
       if(n_ratings * n_baseline > 0, 1 - list_sum([
           least(coalesce(later.counts[k], 0) / later.n, coalesce(earlier.counts[k], 0) / earlier.n)
           FOR k IN [0, 1, 2, 3, 4, 5]
       ]), NULL) AS moved_share,
       CASE WHEN status <> 'compared' THEN status <> 'no_baseline'
            WHEN moved_share IS NULL THEN n_ratings + n_baseline > 0
            ELSE moved_share > 0.1 + sqrt(1 / n_ratings + 1 / n_baseline) END AS flagged
FROM wanted
LEFT JOIN profiles later ON later.id_carga = wanted.id_carga AND later.chapter IS NOT DISTINCT FROM wanted.chapter
LEFT JOIN profiles earlier ON earlier.id_carga = baseline_load AND earlier.chapter IS NOT DISTINCT FROM wanted.chapter
