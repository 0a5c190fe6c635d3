-- uses: person_levels
SELECT matricula, fk_fecha, id_carga, domain_level, overall_level
FROM person_levels
QUALIFY fk_fecha = max(fk_fecha) OVER (PARTITION BY matricula)
