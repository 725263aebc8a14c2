SELECT project_id, region, geographic_zone, timezone, is_admin_project, provider, sku_description,
       usage_category, is_uncategorized, product_category_variants,
       kg::DOUBLE AS co2_allocated_kgco2
FROM allocated_rows
