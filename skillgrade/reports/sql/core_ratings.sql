-- Valid core ratings of known people in the standing loads, by folded capability name.
-- uses: capability_counters, standing_loads
SELECT * REPLACE (lower(rtrim(capacidad, ' ')) AS capacidad)
FROM capability_counters SEMI JOIN standing_loads USING (id_carga)
WHERE matricula IS NOT NULL AND n_nivel BETWEEN 0 AND 5 AND lower(rtrim(tipo_capacidad, ' ')) = 'principal'
