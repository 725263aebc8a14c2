SELECT *,
       row_number() OVER (PARTITION BY export_kind, file_name
                          ORDER BY delivered_at DESC, file_id DESC) > 1 AS superseded,
       regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS text_lines,
       -- The header names that each kind of export must have.
       CASE export_kind
           WHEN 'sku_bills' THEN ['provider', 'SKU Description', 'Usage category',
                                  'Product category', 'Total emissions kgCO2']
           WHEN 'project_usage' THEN ['provider', 'SKU Description', 'Product', 'Region',
                                      'Emissions kgCO2 % of total emissions']
       END AS required
FROM export_files
