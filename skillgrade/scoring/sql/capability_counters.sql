-- uses: capability_fact, current_catalog, role_requirements
WITH categorised AS (
    SELECT id_carga, fk_fecha, matricula, f.rol, matricula_calificador, rol_calificador, fk_chapter,
           d_capacidad.descripcion AS capacidad, tipo_capacidad, n_nivel, n_cores, n_complementarias,
           if(lower(rtrim(tipo_capacidad, ' ')) = 'principal', n_nivel, NULL) AS core,
           if(lower(rtrim(tipo_capacidad, ' ')) = 'complementaria', n_nivel, NULL) AS complementary
    FROM capability_fact f
    LEFT JOIN d_chapter ON pk_chapter = fk_chapter
    LEFT JOIN d_capacidad ON pk_capacidad = fk_capacidad
    LEFT JOIN current_catalog c
           ON lower(rtrim(c.chapter, ' ')) = lower(rtrim(d_chapter.descripcion, ' '))
          AND lower(rtrim(c.rol, ' ')) = lower(rtrim(f.rol, ' '))
          AND lower(rtrim(c.capacidad, ' ')) = lower(rtrim(d_capacidad.descripcion, ' '))
    LEFT JOIN role_requirements r
           ON r.chapter = lower(rtrim(d_chapter.descripcion, ' ')) AND r.rol = lower(rtrim(f.rol, ' '))
)
SELECT * EXCLUDE (core, complementary),
       count(*) FILTER (core >= 2) OVER person AS my2_core,
       count(*) FILTER (core >= 3) OVER person AS my3_core,
       count(*) FILTER (core >= 4) OVER person AS my4_core,
       count(*) FILTER (core >= 5) OVER person AS my5_core,
       count(*) FILTER (complementary >= 2) OVER person AS my2_complementaria,
       count(*) FILTER (complementary >= 4) OVER person AS my4_complementaria,
       count(*) FILTER (complementary >= 5) OVER person AS my5_complementaria
FROM categorised
WINDOW person AS (PARTITION BY id_carga, fk_fecha, matricula)
