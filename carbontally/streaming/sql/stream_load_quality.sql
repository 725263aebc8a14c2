WITH flagged AS (
    SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day,
           product IS NOT NULL AND emissions_pct IS NOT NULL AS complete,
           EXISTS (SELECT 1 FROM usable_bills b WHERE b.sku_description = u.sku_description)
               AS billed
    FROM raw_project_usage u
)
SELECT load_day, count(*) AS usage_rows,
       count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete AND (sku_description IS NULL OR region_host IS NULL))
           AS null_key_rows,
       count(sku_description) FILTER (complete AND NOT billed) AS unknown_sku_rows,
       count(*) FILTER (load_day >= billing_month + INTERVAL '1 month 15 days') AS late_rows,
       CASE WHEN null_key_rows > 0 THEN 'error' WHEN unknown_sku_rows > 0 THEN 'warn' ELSE 'pass'
       END AS status
FROM flagged
GROUP BY load_day
