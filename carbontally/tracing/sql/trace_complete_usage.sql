SELECT * FROM raw_project_usage WHERE product IS NOT NULL AND emissions_pct IS NOT NULL
