SELECT project_id, provider, sku_description, usage_category, count(*) AS count
FROM allocated_rows
GROUP BY ALL
