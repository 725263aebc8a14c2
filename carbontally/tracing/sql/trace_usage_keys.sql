SELECT provider, sku_description, project_id FROM clean_usage
