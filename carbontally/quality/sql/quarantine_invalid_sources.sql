SELECT 'raw_sku_bills' AS source_table, provider, sku_description, NULL::VARCHAR AS project_id,
       total_emissions_kgco2 AS amount, loaded_at,
       concat_ws(',',
           if(provider IN ('AWS', 'GCP', 'Azure'), NULL, 'bad_provider'),
           if(usage_category IN ('Compute', 'Storage', 'Data Transfer', 'Other'),
              NULL, 'bad_usage_category'),
           if(total_emissions_kgco2 IS NULL, 'null_emissions', NULL),
           if(product_category IS NULL, 'null_product_category', NULL),
           if(sku_description IS NULL, 'null_sku', NULL)) AS reasons
FROM raw_sku_bills
WHERE reasons <> ''
UNION ALL
SELECT 'raw_project_usage', provider, sku_description, product, emissions_pct, loaded_at,
       concat_ws(',',
           if(product IS NULL, 'null_project', NULL),
           if(region_host IS NULL, 'null_region', NULL),
           if(emissions_pct IS NULL, 'null_share', NULL),
           if(sku_description IS NULL, 'null_sku', NULL)) AS reasons
FROM raw_project_usage
WHERE reasons <> ''
