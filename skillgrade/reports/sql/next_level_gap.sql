-- uses: domain_conditions, domain_level_warehouse, standing_loads
SELECT l.fk_fecha, l.matricula, l.rol, l.matricula_calificador, l.rol_calificador, l.fk_chapter, rung AS target_level, counter,
       have AS n_have, ceil(need)::BIGINT AS n_need, ceil(need)::BIGINT - have AS n_missing
FROM domain_level_warehouse l
JOIN domain_conditions c
  ON c.id_carga = l.id_carga AND c.matricula = l.matricula AND c.rol = l.rol AND c.fk_chapter = l.fk_chapter
 AND c.matricula_calificador IS NOT DISTINCT FROM l.matricula_calificador
 AND c.rol_calificador IS NOT DISTINCT FROM l.rol_calificador
WHERE rung = n_nivel + 1 AND have < need AND l.id_carga IN (SELECT id_carga FROM standing_loads)
