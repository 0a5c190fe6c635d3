-- uses: staged_ratings
WITH known AS (
    SELECT 'chapter' AS dimension, lower(rtrim(descripcion, ' ')) AS name FROM d_chapter
    UNION SELECT 'capacidad', lower(rtrim(descripcion, ' ')) FROM d_capacidad
    UNION SELECT 'comportamiento', lower(rtrim(descripcion, ' ')) FROM d_comportamiento
), checked AS (
    SELECT *, concat_ws(',',
        if(fecha IS NULL, 'no_period', NULL),
        if(trim(matricula, ' ') != '', NULL, 'no_person'),
        if(trim(matricula_calificador, ' ') != '', NULL, 'no_rater'),
        if(EXISTS (FROM known WHERE dimension = 'chapter' AND name = lower(rtrim(chapter, ' '))), NULL, 'unknown_chapter'),
        if(EXISTS (FROM known WHERE dimension = kind AND name = lower(rtrim(item, ' '))), NULL, 'unknown_item'),
        if(n_nivel IS NULL, 'no_level', NULL),
        if(n_nivel < 0 OR n_nivel > 5, 'level_off_scale', NULL)) AS faults
    FROM staged_ratings
)
SELECT * FROM checked WHERE faults != ''
