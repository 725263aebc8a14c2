SELECT sku_description,
       translate(sku_description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(160),
                 'abcdefghijklmnopqrstuvwxyz') AS folded
FROM (SELECT sku_description FROM raw_sku_bills UNION SELECT sku_description FROM raw_project_usage)
