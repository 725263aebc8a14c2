WITH RECURSIVE bills AS (
    SELECT provider, sku_description, sum(total_emissions_kgco2) AS bill
    FROM usable_bills
    GROUP BY ALL
    HAVING bill > 0
), cells AS (
    SELECT project_id, provider, sku_description, bill, sum(emissions_pct) AS kg
    FROM clean_usage
    JOIN bills USING (provider, sku_description)
    WHERE emissions_pct > 0
    GROUP BY ALL
), fitted AS (
    SELECT *, 0 AS step,
           sum(kg) OVER (PARTITION BY project_id) / sum(kg) OVER ()
           * (SELECT sum(bill) FROM bills SEMI JOIN cells USING (provider, sku_description))
               AS target
    FROM cells
    UNION ALL
    SELECT project_id, provider, sku_description, bill,
           kg * if(step % 2 = 0, target / sum(kg) OVER (PARTITION BY project_id),
                   bill / sum(kg) OVER (PARTITION BY provider, sku_description)),
           step + 1, target
    FROM fitted
    WHERE step < 20
)
SELECT project_id, provider, sku_description, kg AS balanced_kg, target AS project_target_kg
FROM fitted
WHERE step = 20
