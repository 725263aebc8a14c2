SELECT provider, sku_description, project_id, region, usage_pct_of_total
FROM stg_project_usage
ANTI JOIN stg_sku_bills USING (sku_description)
WHERE sku_description IS NOT NULL
