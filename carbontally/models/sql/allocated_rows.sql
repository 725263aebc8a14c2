-- The allocation with its usage row's dates, and the amount as the exact decimal kg.
SELECT *, round(total_emissions_kgco2 * usage_pct_of_total, 6)::DECIMAL(28, 6) AS kg
FROM located_usage
JOIN stg_sku_bills USING (provider, sku_description)
