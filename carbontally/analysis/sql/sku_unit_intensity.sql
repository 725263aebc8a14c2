WITH readings AS (
    SELECT * FROM usage_quantities
    WHERE provider IS NOT NULL AND sku_description IS NOT NULL AND billing_month IS NOT NULL
      AND unit IS NOT NULL AND quantity > 0
), units AS (
    SELECT provider, sku_description, unit FROM readings
    GROUP BY provider, sku_description, unit
    QUALIFY row_number() OVER (PARTITION BY provider, sku_description
                               ORDER BY count(*) DESC, unit) = 1
), billed AS (
    SELECT provider, sku_description, billing_month, sum(total_emissions_kgco2) AS kg
    FROM usable_bills GROUP BY ALL
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY provider, sku_description, billing_month) AS nth
    FROM readings
    JOIN units USING (provider, sku_description, unit)
    JOIN billed USING (provider, sku_description, billing_month)
)
SELECT provider, sku_description, unit, count(DISTINCT billing_month) AS month_count,
       count(DISTINCT product) AS project_count, sum(quantity) AS quantity,
       sum(kg) FILTER (nth = 1) AS billed_kg,
       CASE WHEN billed_kg > 0 THEN billed_kg / sum(quantity) END AS kg_per_unit
FROM counted
GROUP BY provider, sku_description, unit
