SELECT 'stg_sku_bills' AS model, 'staging' AS layer, 'view' AS materialization,
       count(*) AS row_count, sum(total_emissions_kgco2) AS measure_sum
FROM stg_sku_bills
UNION ALL
SELECT 'stg_project_usage', 'staging', 'view', count(*), sum(usage_pct_of_total)
FROM stg_project_usage
UNION ALL
SELECT 'int_co2_allocated', 'intermediate', 'view', count(*), sum(co2_allocated_kgco2)
FROM int_co2_allocated
UNION ALL
SELECT 'dim_regions', 'marts', 'table', count(*), NULL FROM dim_regions
UNION ALL
SELECT 'mart_co2_by_project', 'marts', 'table', count(*), sum(total_co2_kg) FROM mart_co2_by_project
UNION ALL
SELECT 'mart_co2_by_region', 'marts', 'table', count(*), sum(total_co2_kg) FROM mart_co2_by_region
UNION ALL
SELECT 'mart_co2_forecast', 'marts', 'table', count(*), sum(current_total_co2_kg)
FROM mart_co2_forecast
