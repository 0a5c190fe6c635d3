-- uses: staged_ratings
SELECT * EXCLUDE (n_nivel), count(*) AS n_rows, min(n_nivel) AS lowest_level, max(n_nivel) AS highest_level,
       count(DISTINCT [n_nivel]) > 1 AS conflicting
FROM staged_ratings
GROUP BY ALL
HAVING count(*) > 1
