-- uses: person_levels
WITH taken AS (
    SELECT fk_fecha, matricula, overall_level, count(*) OVER (PARTITION BY fk_fecha, overall_level) AS n_stratum
    FROM person_levels
    QUALIFY row_number() OVER (PARTITION BY fk_fecha, overall_level ORDER BY sha256(fk_fecha || '|' || matricula))
            <= greatest(3, ceil(n_stratum / 50))
)
SELECT *, n_stratum / count(*) OVER (PARTITION BY fk_fecha, overall_level) AS weight FROM taken
