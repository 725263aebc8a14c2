WITH flags AS (
    SELECT 'stg_sku_bills' AS model, provider, sku_description,
           COLUMNS(['sku_description', 'provider', 'total_emissions_kgco2', 'usage_category',
                    'is_uncategorized']) IS NULL AS "null_\0"
    FROM stg_sku_bills
    UNION ALL BY NAME
    SELECT 'stg_project_usage' AS model, provider, sku_description, project_id, region,
           COLUMNS(['project_id', 'sku_description', 'region', 'usage_pct_of_total',
                    'is_admin_project']) IS NULL AS "null_\0"
    FROM stg_project_usage
    UNION ALL BY NAME
    SELECT 'int_co2_allocated' AS model, provider, sku_description, project_id, region,
           COLUMNS(['project_id', 'region', 'sku_description', 'usage_category',
                    'co2_allocated_kgco2']) IS NULL AS "null_\0"
    FROM int_co2_allocated
    UNION ALL BY NAME
    SELECT 'mart_co2_by_project' AS model, provider, project_id, region,
           COLUMNS(['project_id', 'region', 'total_co2_kg', 'pct_of_total_co2', 'co2_rank'])
               IS NULL AS "null_\0"
    FROM mart_co2_by_project
    UNION ALL BY NAME
    SELECT 'mart_co2_by_region' AS model, provider, region,
           COLUMNS(['region', 'total_co2_kg', 'project_count', 'co2_per_project_kg',
                    'greenness_rank']) IS NULL AS "null_\0"
    FROM mart_co2_by_region
    UNION ALL BY NAME
    SELECT 'mart_co2_forecast' AS model,
           COLUMNS(['current_projects', 'current_total_co2_kg', 'projected_co2_kg',
                    'optimistic_co2_target_kg']) IS NULL AS "null_\0"
    FROM mart_co2_forecast
)
SELECT model, flag[6:] AS column_name, provider, sku_description, project_id, region
FROM (UNPIVOT flags ON COLUMNS('^null_') INTO NAME flag VALUE is_null)
WHERE is_null
