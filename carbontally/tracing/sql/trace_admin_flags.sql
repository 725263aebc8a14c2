SELECT project_id, region_host, is_admin_project, count(*) AS count FROM clean_usage GROUP BY ALL
