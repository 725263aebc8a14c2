SELECT file_id, line_no, billing_month, cells[1] AS provider, cells[2] AS sku_description,
       cells[3] AS product, cells[4] AS region_host, figure AS emissions_pct
FROM accepted_lines
WHERE export_kind = 'project_usage'
