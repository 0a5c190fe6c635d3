-- uses: standing_capabilities
WITH held AS (
    SELECT DISTINCT (fecha, matricula) AS basket, item
    FROM standing_capabilities
    WHERE n_nivel BETWEEN 3 AND 5 AND matricula IS NOT NULL AND item IS NOT NULL
), singles AS (
    SELECT item, count(*) AS n, (SELECT count(DISTINCT basket) FROM held) AS total FROM held GROUP BY item HAVING n >= 10
), common AS (
    FROM held SEMI JOIN singles USING (item)
), givens AS (
    SELECT *, count(*) OVER (PARTITION BY given_a, given_b) AS n_given
    FROM (SELECT basket, item AS given_a, NULL::VARCHAR AS given_b FROM common
          UNION ALL
          SELECT basket, a.item, b.item FROM common a JOIN common b USING (basket) WHERE a.item < b.item)
    QUALIFY n_given >= 10
)
SELECT given_a, given_b, item AS then_c, count(*) AS n_baskets, n_baskets / n_given AS confidence, confidence / (n / total) AS lift
FROM givens JOIN common USING (basket) JOIN singles USING (item)
WHERE item != given_a AND item IS DISTINCT FROM given_b
GROUP BY given_a, given_b, item, n_given, n, total
HAVING confidence >= 0.6 AND n_baskets >= 10 AND n_baskets * 500 >= total
