-- uses: overall_level_warehouse, standing_loads
SELECT * EXCLUDE (id_carga) FROM overall_level_warehouse SEMI JOIN standing_loads USING (id_carga)
