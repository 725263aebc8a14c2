SELECT project_id, region, is_admin_project, provider, count(*) AS allocated_rows,
       round(sum(kg), 4)::DOUBLE AS total_co2_kg, max(loaded_at) AS last_loaded_at
FROM allocated_rows
GROUP BY ALL
