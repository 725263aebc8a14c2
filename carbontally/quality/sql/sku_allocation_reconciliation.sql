SELECT b.provider, b.sku_description, b.usage_category,
       any_value(b.total_emissions_kgco2) AS billed_kg,
       count(kg) AS allocated_rows,
       count(DISTINCT project_id) AS project_count,
       ifnull(sum(kg), 0)::DOUBLE AS allocated_kg,
       billed_kg - allocated_kg AS unallocated_kg,
       100 * allocated_kg / nullif(billed_kg, 0) AS allocated_pct
FROM stg_sku_bills b
LEFT JOIN allocated_rows a
  ON a.provider = b.provider AND a.sku_description = b.sku_description
 AND a.usage_category IS NOT DISTINCT FROM b.usage_category
GROUP BY b.provider, b.sku_description, b.usage_category
