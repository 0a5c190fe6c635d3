-- uses: standing_capabilities
WITH counted AS (
    SELECT chapter, word, count(*) AS n_comments, count(*) FILTER (n_nivel <= 2) AS n_low, n_low / n_comments AS low_share
    FROM (SELECT lower(rtrim(chapter, ' ')) AS chapter, n_nivel,
                 unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(comentario)), '\p{L}+'))) AS word
          FROM standing_capabilities
          WHERE n_nivel BETWEEN 0 AND 5 AND chapter IS NOT NULL)
    WHERE length(word) >= 4
    GROUP BY chapter, word
)
SELECT chapter, (row_number() OVER (PARTITION BY chapter ORDER BY low_share DESC, n_low DESC, word))::INT AS word_rank,
       word, n_comments, n_low, low_share
FROM counted
WHERE n_low >= 5
QUALIFY word_rank <= 10
