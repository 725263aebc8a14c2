SELECT project_id, region, is_admin_project, provider,
       co2_compute_kg, co2_storage_kg, co2_data_transfer_kg, co2_other_kg
FROM mart_co2_by_project
