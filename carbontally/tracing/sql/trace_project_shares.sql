SELECT project_id, region, is_admin_project, provider, total_co2_kg, pct_of_total_co2
FROM mart_co2_by_project
