SELECT provider, sku_description, usage_category, count(*) AS product_category_variants
FROM usable_bills
GROUP BY ALL
