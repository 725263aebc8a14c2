WITH used AS (
    SELECT provider, sku_description, billing_month, count(*) AS usage_rows,
           min(loaded_at) AS first_usage_at, sum(emissions_pct) AS pct
    FROM clean_usage
    WHERE provider IS NOT NULL AND sku_description IS NOT NULL AND billing_month IS NOT NULL
    GROUP BY ALL
), billed AS (
    SELECT provider, sku_description, billing_month, min(loaded_at) AS first_bill_at,
           sum(total_emissions_kgco2) AS kg
    FROM usable_bills
    GROUP BY ALL
)
SELECT provider, sku_description, billing_month, usage_rows, first_usage_at, first_bill_at,
       CASE WHEN first_bill_at IS NULL THEN 'missing'
            WHEN first_bill_at > first_usage_at + INTERVAL 720 HOURS THEN 'late'
            ELSE 'on_time' END AS status,
       kg * pct / 100 AS allocated_kg
FROM used
LEFT JOIN billed USING (provider, sku_description, billing_month)
