SELECT provider, sku_description, usage_category,
       sum(total_emissions_kgco2) AS total_emissions_kgco2,
       bool_or(product_category = 'Uncategorized') AS is_uncategorized,
       count(*) AS product_category_variants
FROM usable_bills
GROUP BY ALL
