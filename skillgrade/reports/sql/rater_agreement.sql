-- The squared differences over all ordered pairs of m values, divided by m - 1, are 2 m times their sample variance.
-- uses: rater_values
SELECT item AS capacidad, count(DISTINCT (fecha, matricula)) AS n_units, count(*) AS n_values,
       2 * avg(in_unit) AS observed, 2 * var_samp(value) AS expected, round(1 - observed / nullif(expected, 0), 9) AS alpha
FROM (SELECT *, var_samp(value) OVER (PARTITION BY fecha, matricula, item) AS in_unit FROM rater_values)
GROUP BY item
