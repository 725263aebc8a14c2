SELECT project_id, provider, sku_description, usage_category, total_emissions_kgco2,
       usage_pct_of_total, kg::DOUBLE AS co2_allocated_kgco2
FROM allocated_rows
