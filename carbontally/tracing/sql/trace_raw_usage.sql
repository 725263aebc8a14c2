SELECT * FROM raw_project_usage
