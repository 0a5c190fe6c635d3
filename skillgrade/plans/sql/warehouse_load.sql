-- Once the last load has run on top of the earlier ones, every period holds its standing load.
-- uses: fact_rows, standing_loads
SELECT * EXCLUDE (id_carga) FROM fact_rows SEMI JOIN standing_loads USING (id_carga)
