-- uses: person_steps, standing_loads
WITH states AS (
    SELECT matricula, step, coalesce(overall_level::VARCHAR, 'unscored') AS state FROM person_steps
), counted AS (
    SELECT period AS from_fecha, next_period AS to_fecha, coalesce(earlier.state, 'absent') AS from_state,
           coalesce(later.state, 'absent') AS to_state, count(*) AS n_people
    FROM states earlier
    FULL JOIN (SELECT * REPLACE (step - 1 AS step) FROM states) later USING (matricula, step)
    JOIN standing_loads USING (step)
    WHERE next_period IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_people / sum(n_people) OVER (PARTITION BY from_fecha, from_state) AS share FROM counted
