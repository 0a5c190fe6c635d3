-- uses: person_steps
WITH marked AS (
    SELECT *, lag(step) OVER person IS DISTINCT FROM step - 1
              OR lag(overall_level) OVER person IS DISTINCT FROM overall_level AS begins
    FROM person_steps
    WINDOW person AS (PARTITION BY matricula ORDER BY step)
), spells AS (
    SELECT matricula, min(period) AS valid_from, last(next_period ORDER BY step) AS valid_to, overall_level,
           count(*) AS n_periods
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY matricula ORDER BY step) AS spell FROM marked)
    GROUP BY matricula, spell, overall_level
)
SELECT * EXCLUDE (n_periods), lag(overall_level) OVER (PARTITION BY matricula ORDER BY valid_from) AS previous_level, n_periods
FROM spells
