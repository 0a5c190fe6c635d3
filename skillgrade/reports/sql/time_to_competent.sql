-- uses: person_steps
WITH people AS (
    SELECT first(overall_level ORDER BY step) AS start_level, min(step) FILTER (overall_level >= 3) - min(step) AS reached_after,
           max(step) - min(step) AS seen_for
    FROM person_steps
    GROUP BY matricula
), steps AS (
    SELECT start_level, step::INT AS step, count(*) AS n_at_risk, count(*) FILTER (step = reached_after) AS n_reached
    FROM (SELECT *, unnest(generate_series(1, coalesce(reached_after, seen_for))) AS step FROM people WHERE start_level <= 2)
    GROUP BY ALL
)
SELECT *, product(1 - n_reached / n_at_risk) OVER (PARTITION BY start_level ORDER BY step) AS still_below FROM steps
