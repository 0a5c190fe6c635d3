SELECT 'capacidad' AS kind, id_carga, fecha, matricula, rol, matricula_calificador, rol_calificador, chapter,
       capacidad AS item, n_nivel
FROM resultado_capacidad
UNION ALL
SELECT 'comportamiento', id_carga, fecha, matricula, rol, matricula_calificador, rol_calificador, chapter,
       comportamiento, n_nivel
FROM resultado_comportamiento
