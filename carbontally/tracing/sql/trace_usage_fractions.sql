SELECT project_id, provider, sku_description, emissions_pct, usage_pct_of_total FROM clean_usage
