WITH variants AS (
    SELECT provider, sku_description, product_category, sum(total_emissions_kgco2) AS billed_kg
    FROM usable_bills
    GROUP BY ALL
), received AS (
    SELECT project_id, product_category, sum(billed_kg * usage_pct_of_total) AS co2_kg,
           count(DISTINCT sku_description) AS sku_count
    FROM clean_usage
    JOIN variants USING (provider, sku_description)
    GROUP BY ALL
)
SELECT *, if(sum(co2_kg) OVER own > 0, 100 * co2_kg / sum(co2_kg) OVER own, NULL) AS pct_of_project
FROM received
WINDOW own AS (PARTITION BY project_id)
