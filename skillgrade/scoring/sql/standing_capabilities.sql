-- The capability ratings of the standing loads, with the folded capability name as item.
-- uses: standing_loads
SELECT *, lower(rtrim(capacidad, ' ')) AS item FROM resultado_capacidad SEMI JOIN standing_loads USING (id_carga)
