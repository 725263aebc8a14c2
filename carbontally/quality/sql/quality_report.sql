WITH declared (check_name, severity, model, column_names) AS (
    VALUES
        ('not_null', 'error', 'stg_sku_bills', ['sku_description', 'provider',
            'total_emissions_kgco2', 'usage_category', 'is_uncategorized']),
        ('not_null', 'error', 'stg_project_usage', ['project_id', 'sku_description', 'region',
            'usage_pct_of_total', 'is_admin_project']),
        ('not_null', 'error', 'int_co2_allocated', ['project_id', 'region', 'sku_description',
            'usage_category', 'co2_allocated_kgco2']),
        ('not_null', 'error', 'mart_co2_by_project', ['project_id', 'region', 'total_co2_kg',
            'pct_of_total_co2', 'co2_rank']),
        ('not_null', 'error', 'mart_co2_by_region', ['region', 'total_co2_kg', 'project_count',
            'co2_per_project_kg', 'greenness_rank']),
        ('not_null', 'error', 'mart_co2_forecast', ['current_projects', 'current_total_co2_kg',
            'projected_co2_kg', 'optimistic_co2_target_kg']),
        ('unique', 'warn', 'stg_sku_bills', ['sku_description']),
        ('unique', 'error', 'mart_co2_by_project', ['project_id']),
        ('unique', 'error', 'mart_co2_by_region', ['region']),
        ('accepted_values', 'error', 'stg_sku_bills', ['provider', 'usage_category']),
        ('relationships', 'warn', 'stg_project_usage', ['sku_description']),
        ('shares_sum_to_one', 'warn', 'stg_project_usage', ['usage_pct_of_total'])
), checks AS (
    SELECT model, unnest(column_names) AS column_name, check_name, severity FROM declared
), failed (model, column_name, check_name) AS (
    SELECT model, column_name, 'not_null' FROM check_not_null
    UNION ALL
    SELECT model, column_name, 'unique' FROM check_unique
    UNION ALL
    SELECT 'stg_sku_bills', column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL
    SELECT 'stg_project_usage', 'sku_description', 'relationships' FROM check_relationships
    UNION ALL
    SELECT 'stg_project_usage', 'usage_pct_of_total', 'shares_sum_to_one'
    FROM check_shares_sum_to_one
)
SELECT checks.*, count(failed.model) AS failures, if(failures = 0, 'pass', severity) AS status
FROM checks
LEFT JOIN failed USING (model, column_name, check_name)
GROUP BY checks.model, checks.column_name, checks.check_name, severity
