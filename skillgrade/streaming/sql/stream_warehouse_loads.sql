-- uses: overall_level_warehouse, warehouse_dispatch
SELECT levels.* EXCLUDE (id_carga), id_solicitud
FROM overall_level_warehouse levels JOIN warehouse_dispatch requests ON requests.id_carga = levels.id_carga AND in_force
