SELECT *,
       (SELECT max(loaded_at) FROM usable_bills b
        WHERE b.provider IS NOT DISTINCT FROM s.provider
          AND b.sku_description IS NOT DISTINCT FROM s.sku_description
          AND b.usage_category IS NOT DISTINCT FROM s.usage_category) AS last_loaded_at
FROM stg_sku_bills s
