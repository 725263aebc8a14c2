WITH by_sku AS (
    SELECT region, project_id, sku_description, sum(kg) AS kg
    FROM customer_rows
    WHERE region IS NOT NULL
    GROUP BY ALL
)
SELECT region, project_id, sum(kg)::DOUBLE AS co2_kg,
       rank() OVER (PARTITION BY region ORDER BY sum(kg) DESC) AS region_rank,
       first(sku_description ORDER BY kg DESC, sku_description) AS top_sku,
       max(kg)::DOUBLE AS top_sku_kg,
       100 * co2_kg / nullif(sum(sum(kg)) OVER (PARTITION BY region), 0) AS pct_of_region
FROM by_sku
GROUP BY region, project_id
QUALIFY region_rank <= 10
