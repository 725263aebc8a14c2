SELECT project_id, region, is_admin_project, provider, total_co2_kg, co2_rank
FROM mart_co2_by_project
