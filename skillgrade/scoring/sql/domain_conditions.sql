-- One row per assessment and condition of a domain level, with what the person has and needs.
-- uses: capability_counters, domain_rungs
SELECT *,
       CASE asks WHEN 'all cores' THEN n_cores
                 WHEN 'share of cores' THEN n_cores / 2
                 WHEN 'share of complementaries' THEN n_complementarias / 2
                 ELSE 2 END AS need
FROM (UNPIVOT (SELECT DISTINCT * EXCLUDE (capacidad, tipo_capacidad, n_nivel) FROM capability_counters)
      ON COLUMNS('^my') INTO NAME counter VALUE have)
JOIN domain_rungs USING (counter)
