SELECT provider, sku_description, project_id, region, geographic_zone, timezone,
       usage_pct_of_total, is_admin_project
FROM located_usage
