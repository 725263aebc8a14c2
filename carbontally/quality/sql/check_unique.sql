WITH tested (model, column_name, failing_value) AS (
    SELECT 'stg_sku_bills', 'sku_description', sku_description FROM stg_sku_bills
    UNION ALL
    SELECT 'mart_co2_by_project', 'project_id', project_id FROM mart_co2_by_project
    UNION ALL
    SELECT 'mart_co2_by_region', 'region', region FROM mart_co2_by_region
)
SELECT *, count(*) AS row_count
FROM tested
GROUP BY ALL
HAVING count(failing_value) > 1
