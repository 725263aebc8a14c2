SELECT file_id, line_no, billing_month, cells[1] AS provider, cells[2] AS sku_description,
       cells[3] AS usage_category, cells[4] AS product_category, figure AS total_emissions_kgco2
FROM accepted_lines
WHERE export_kind = 'sku_bills'
