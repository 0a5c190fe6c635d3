-- Each person's overall level with the place of its period among the standing ones.
-- uses: person_levels, standing_loads
SELECT matricula, overall_level, period, next_period, step FROM person_levels JOIN standing_loads USING (id_carga)
