SELECT * FROM raw_sku_bills
