SELECT project_id, region, is_admin_project, provider, sum(kg)::DOUBLE AS co2_kg
FROM allocated_rows
GROUP BY ALL
