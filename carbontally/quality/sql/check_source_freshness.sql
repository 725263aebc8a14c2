WITH latest (source_table, max_loaded_at) AS (
    SELECT 'raw_sku_bills', max(loaded_at) FROM raw_sku_bills
    UNION ALL
    SELECT 'raw_project_usage', max(loaded_at) FROM raw_project_usage
), moments AS (
    SELECT source_table,
           unnest(['2026-02-15 00:00:00+00', '2026-03-15 00:00:00+00',
                   '2026-04-20 00:00:00+00']::TIMESTAMPTZ[]) AS as_of,
           max_loaded_at
    FROM latest
)
SELECT *, (epoch_us(as_of) - epoch_us(max_loaded_at)) / 86400e6 AS age_days,
       CASE WHEN age_days <= 30 THEN 'pass' WHEN age_days <= 90 THEN 'warn' ELSE 'error' END
           AS status
FROM moments
