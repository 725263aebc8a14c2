WITH stored_keys AS (
    SELECT struct_pack(provider, sku_description, usage_category, product_category, billing_month)
               AS bill,
           count(*) AS n, sum(total_emissions_kgco2) AS kg
    FROM raw_sku_bills
    GROUP BY bill
), exported_keys AS (
    SELECT struct_pack(provider, sku_description, usage_category, product_category, billing_month)
               AS bill,
           count(*) AS n, sum(total_emissions_kgco2) AS kg
    FROM load_sku_bill_exports
    GROUP BY bill
)
SELECT unnest(coalesce(e.bill, s.bill)),
       coalesce(e.n, s.n) AS row_count,
       if(e.n IS NULL, s.kg, e.kg) AS total_kg,
       s.kg AS previous_kg,
       CASE WHEN e.n IS NULL THEN 'kept' WHEN s.n IS NULL THEN 'inserted' ELSE 'replaced' END
           AS outcome
FROM stored_keys s
FULL JOIN exported_keys e ON e.bill IS NOT DISTINCT FROM s.bill
