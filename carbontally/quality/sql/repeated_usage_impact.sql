WITH different AS (
    SELECT project_id, provider, sku_description, region_host, region, emissions_pct, billing_month,
           count(*) AS copies
    FROM clean_usage
    GROUP BY ALL
), surplus AS (
    SELECT project_id, (sum(copies) - count(*))::BIGINT AS surplus_rows FROM different GROUP BY ALL
), reported AS (
    SELECT project_id, sum(kg) AS kg FROM allocated_rows GROUP BY ALL
), deduplicated AS (
    SELECT project_id,
           sum(round(total_emissions_kgco2 * (emissions_pct / 100), 6)::DECIMAL(28, 6)) AS kg
    FROM different
    JOIN stg_sku_bills USING (provider, sku_description)
    LEFT JOIN dim_regions ON region_id = region
    GROUP BY ALL
)
SELECT project_id, surplus_rows,
       ifnull(reported.kg, 0)::DOUBLE AS reported_kg,
       ifnull(deduplicated.kg, 0)::DOUBLE AS deduplicated_kg,
       ifnull(reported.kg - deduplicated.kg, 0)::DOUBLE AS overstated_kg
FROM surplus
LEFT JOIN reported USING (project_id)
LEFT JOIN deduplicated USING (project_id)
WHERE surplus_rows > 0
