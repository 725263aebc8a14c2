SELECT * FROM raw_sku_bills WHERE total_emissions_kgco2 IS NOT NULL
