-- uses: warehouse_load
WITH staged AS (
    SELECT 'resultado_capacidad' AS table_name, * FROM resultado_capacidad
    UNION ALL BY NAME SELECT 'resultado_comportamiento' AS table_name, * FROM resultado_comportamiento
), seen AS (
    SELECT fecha, lower(rtrim(unnest([matricula, matricula_calificador]), ' ')) AS id FROM staged
), gone AS (
    SELECT id FROM seen WHERE id IS NOT NULL EXCEPT SELECT id FROM seen WHERE fecha >= 20240630
), judged AS (
    SELECT *, (lower(rtrim(matricula, ' ')) IN (FROM gone)) IS NOT TRUE AS stays,
           (lower(rtrim(matricula_calificador, ' ')) IN (FROM gone)) IS NOT TRUE AS keeps_rater
    FROM (FROM staged UNION ALL BY NAME SELECT fact AS table_name, fk_fecha AS fecha, * FROM warehouse_load)
)
SELECT table_name, fecha, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       rows_after - count(matricula_calificador) FILTER (stays AND keeps_rater) AS n_no_rater,
       count(comentario) FILTER (stays AND keeps_rater) AS n_comments
FROM judged
GROUP BY table_name, fecha
