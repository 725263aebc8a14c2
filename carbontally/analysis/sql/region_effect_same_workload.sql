-- Each step replaces a row's effect: by its SKU's after an even step, else by its site's.
WITH RECURSIVE fitted AS (
    SELECT provider, sku_description, region, ln(emissions_pct) AS y, 0::DOUBLE AS effect, 0 AS step
    FROM clean_usage
    WHERE emissions_pct > 0 AND NOT is_admin_project
      AND provider IS NOT NULL AND sku_description IS NOT NULL AND region IS NOT NULL
    UNION ALL
    SELECT provider, sku_description, region, y,
           avg(y - effect) OVER (PARTITION BY provider, if(step % 2 = 0, sku_description, region)),
           step + 1
    FROM fitted
    WHERE step < 20
)
SELECT provider, region, count(*) AS usage_rows, exp(any_value(effect)) AS relative_intensity
FROM fitted
WHERE step = 20
GROUP BY ALL
