-- Of copies that arrive in the same batch, the one loaded first is kept.
SELECT provider, sku_description, product, region_host, emissions_pct, billing_month,
       min(loaded_at) AS loaded_at
FROM raw_project_usage
GROUP BY ALL
