-- The rows that each staged load would give the three facts.
-- uses: capability_fact, behaviour_fact, overall_level_warehouse
SELECT id_carga, fact, fk_fecha, matricula, rol, matricula_calificador, rol_calificador, fk_chapter, fk_capacidad,
       fk_comportamiento, n_nivel, nivel, flag_conocimiento, comentario
FROM (SELECT 'capacidad' AS fact, * FROM capability_fact
      UNION ALL BY NAME SELECT 'comportamiento' AS fact, * FROM behaviour_fact
      UNION ALL BY NAME SELECT 'expertise' AS fact, * FROM overall_level_warehouse)
