SELECT * FROM build_all_models WHERE materialization = 'view'
