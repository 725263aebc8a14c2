SELECT 'provider' AS column_name, provider AS failing_value, count(*) AS row_count
FROM stg_sku_bills
WHERE provider NOT IN ('AWS', 'GCP', 'Azure')
GROUP BY provider
UNION ALL
SELECT 'usage_category', usage_category, count(*)
FROM stg_sku_bills
WHERE usage_category NOT IN ('Compute', 'Storage', 'Data Transfer', 'Other')
GROUP BY usage_category
