SELECT project_id, region, is_admin_project, provider, total_co2_kg
FROM mart_co2_by_project
ORDER BY co2_rank, project_id, region NULLS FIRST, is_admin_project, provider
