WITH bills AS (
    SELECT provider, sku_description, sum(total_emissions_kgco2) AS billed_kg
    FROM usable_bills
    GROUP BY ALL
), received AS (
    SELECT project_id, provider, sku_description,
           billed_kg * ifnull(
               emissions_pct / sum(emissions_pct) OVER (PARTITION BY provider, sku_description), 1
           ) AS kg
    FROM bills
    LEFT JOIN (SELECT * FROM clean_usage WHERE emissions_pct > 0) USING (provider, sku_description)
)
SELECT project_id, provider, sum(kg) AS co2_kg, count(DISTINCT [sku_description]) AS sku_count
FROM received
GROUP BY ALL
