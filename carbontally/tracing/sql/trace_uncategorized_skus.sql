SELECT provider, sku_description, usage_category, is_uncategorized FROM stg_sku_bills
