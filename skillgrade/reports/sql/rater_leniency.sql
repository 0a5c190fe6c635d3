-- uses: rater_values
SELECT rater AS matricula_calificador, count(*) AS n_units, avg(value) AS own_mean, avg(of_others) AS others_mean,
       count(*) FILTER (value > of_others) AS n_above, count(*) FILTER (value < of_others) AS n_below
FROM (SELECT *, avg(value) OVER (PARTITION BY fecha, matricula, item
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS of_others
      FROM rater_values)
GROUP BY rater
