SELECT region, provider, geographic_zone, timezone, project_count, sku_count FROM mart_co2_by_region
