WITH shares AS (
    SELECT *, sum(emissions_pct) OVER (PARTITION BY billing_month) AS month_pct FROM clean_usage
), bills AS (
    SELECT billing_month, provider, sku_description, sum(total_emissions_kgco2) AS billed_kg
    FROM usable_bills
    GROUP BY ALL
)
SELECT billing_month, project_id, region, provider,
       sum(emissions_pct / month_pct * billed_kg) AS co2_kg,
       count(DISTINCT sku_description) AS sku_count
FROM shares
JOIN bills USING (billing_month, provider, sku_description)
WHERE month_pct > 0
GROUP BY ALL
